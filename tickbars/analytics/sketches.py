"""Mergeable, bounded-size sketches that answer queries for any period from a single pass over the trades."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    explode,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    kll_merge_agg_double,
    kll_sketch_agg_double,
    kll_sketch_get_quantile_double,
    lit,
    percentile_approx,
    when,
    xxhash64,
)
from pyspark.sql.types import BinaryType, DateType

from tickbars.functions.times import (
    HOUR,
    to_date,
    floor_time,
    hour_label,
    millis_between,
)
from tickbars.schemas import LONG, TEXT, build_schema
from tickbars.sources.tables import PartitionedTable
from tickbars.workspace import materialize

# Start and end timestamp columns for each latency stage.
LAG_STAGES = {
    "exchange": ("trade_time", "event_time"),
    "ingest": ("event_time", "processed_at"),
    "total": ("trade_time", "processed_at"),
}
# Rank error 0.02%.
LAG_ACCURACY = 5_000
# Rank error about 0.4%; sketch size about 20 kB.
KLL_K = 800
# Standard error 0.8%; sketch size at most 16 kB.
HLL_PRECISION = 14

SIZE_SKETCH_SCHEMA = build_schema(
    symbol=TEXT, trade_date=DateType(), trade_count=LONG, sketch=BinaryType()
)


def feed_latency(trades: DataFrame) -> DataFrame:
    """Compute approximate p50, p95 and p99 latency and the exact maximum per processing hour and stage."""
    percentiles = (50, 95, 99)
    latencies = trades.select(
        floor_time("processed_at", HOUR).alias("hour_start"),
        *[
            millis_between(*time_cols).alias(stage)
            for stage, time_cols in LAG_STAGES.items()
        ],
    ).unpivot("hour_start", list(LAG_STAGES), "stage", "lag")
    estimates = percentile_approx(
        "lag", [pct / 100 for pct in percentiles], LAG_ACCURACY
    )
    return latencies.groupBy("hour_start", "stage").agg(
        count("*").alias("trade_count"),
        *[
            estimates[index].alias(f"p{pct}_ms")
            for index, pct in enumerate(percentiles)
        ],
        F.max("lag").alias("max_ms"),
    )


def size_sketch_table(spark: SparkSession, path: str) -> PartitionedTable:
    """Open the :func:`build_size_sketches` table, partitioned by date so new days can be added incrementally."""
    return PartitionedTable(spark, path, SIZE_SKETCH_SCHEMA, col("trade_date"))


def build_size_sketches(trades: DataFrame) -> DataFrame:
    """Build one KLL sketch of positive quantities per symbol and UTC date."""
    sketch = kll_sketch_agg_double(col("quantity").cast("double"), KLL_K)
    by_symbol_date = trades.filter("quantity > 0").groupBy(
        "symbol", to_date("trade_time").alias("trade_date")
    )
    return by_symbol_date.agg(count("*").alias("trade_count"), sketch.alias("sketch"))


def _explode_periods(df: DataFrame, *labels: Column) -> DataFrame:
    """Explode each row into one row per ``period`` label, plus one for 'all'."""
    return df.withColumn(
        "period",
        explode(array(*[label.cast("string") for label in labels], lit("all"))),
    )


def size_quantiles(
    sketches: DataFrame, percentiles: tuple[int, ...] = (50, 90, 99)
) -> DataFrame:
    """Estimate trade size percentiles per symbol, for each date and across all dates."""
    by_symbol_period = _explode_periods(sketches, col("trade_date")).groupBy(
        "symbol", "period"
    )
    merged = by_symbol_period.agg(
        F.sum("trade_count").alias("trade_count"),
        kll_merge_agg_double("sketch", KLL_K).alias("sketch"),
    )
    estimates = {
        f"p{pct}_quantity": kll_sketch_get_quantile_double("sketch", lit(pct / 100))
        for pct in percentiles
    }
    return merged.withColumns(estimates).drop("sketch")


def distinct_counts(trades: DataFrame) -> DataFrame:
    """Estimate the number of distinct trades, symbols and price levels per hour, per date and overall."""
    key_hashes = {
        "distinct_trades": xxhash64("symbol", "trade_id"),
        "distinct_symbols": xxhash64("symbol"),
        "distinct_levels": when(col("price").isNotNull(), xxhash64("symbol", "price")),
    }
    hourly_sketches = trades.groupBy(floor_time("trade_time", HOUR).alias("hour")).agg(
        count("*").alias("row_count"),
        *[
            hll_sketch_agg(key_hash, HLL_PRECISION).alias(name)
            for name, key_hash in key_hashes.items()
        ],
    )
    return (
        _explode_periods(hourly_sketches, hour_label("hour"), to_date("hour"))
        .groupBy("period")
        .agg(
            F.sum("row_count").alias("row_count"),
            *[
                hll_sketch_estimate(hll_union_agg(name)).alias(name)
                for name in key_hashes
            ],
        )
    )


def frequent_trade_sizes(
    trades: DataFrame, min_percent: int = 1, min_trades: int = 100
) -> DataFrame:
    """Return the quantities that account for at least ``min_percent`` of a symbol's trades.

    Quantities are multiples of the lot size and have low cardinality, so exact counts need only a small shuffle.
    """
    valid_trades = trades.filter("quantity > 0")
    symbol_counts = valid_trades.groupBy("symbol").agg(
        count("*").alias("symbol_trades")
    )
    active = materialize(symbol_counts.filter(col("symbol_trades") >= min_trades))
    counts = valid_trades.groupBy("symbol", "quantity").agg(
        count("*").alias("estimated_count")
    )
    return counts.join(active, "symbol").filter(
        col("estimated_count") * 100 >= col("symbol_trades") * min_percent
    )
