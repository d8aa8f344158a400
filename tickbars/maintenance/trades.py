"""Deduplication, upsert, archival and retention jobs for the trade table."""

from datetime import datetime, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    create_map,
    isnull,
    lit,
    shiftright,
    struct,
)
from pyspark.sql.types import BooleanType

from tickbars.functions.amounts import total
from tickbars.functions.times import DAY, EPOCH, MINUTE, to_date, time_literal
from tickbars.operators.candles import (
    ARRIVAL_ORDER,
    CANDLE_KEY,
    aggregate_windows,
    finalize_candles,
    merge_candle_aggs,
    partial_candle_aggs,
)
from tickbars.operators.trades import (
    TRADE_KEY,
    clean_trades,
    filter_non_null_amounts,
    with_timestamps,
)
from tickbars.schemas import (
    LONG,
    PARTIAL_CANDLE,
    TEXT,
    TRADE,
    WINDOW,
    conform_to_schema,
    build_schema,
)
from tickbars.sources.tables import (
    REWRITE_PREFIX,
    DailyTable,
    PartitionedTable,
    open_candle_table,
)
from tickbars.workspace import materialize

ID_BUCKET_BITS = 12

DEDUPED_TRADE = build_schema(TRADE, copies=LONG, conflicting=BooleanType())
MERGED_TRADE = build_schema(TRADE, outcome=TEXT)
EXPIRED_BAR = build_schema(PARTIAL_CANDLE, source_rewrite=TEXT)


def deduplicate_trades(trades: DataFrame) -> DataFrame:
    """Keep the earliest stored row per symbol and trade id, adding a ``copies`` count and a ``conflicting`` flag."""
    sort_key = struct(
        "processed_at",
        "trade_time",
        isnull("price").alias("no_price"),
        "price",
        isnull("quantity").alias("no_quantity"),
        "quantity",
        "event_time",
        "event_time_ms",
        "trade_time_ms",
    )
    payload = struct("trade_time", "price", "quantity")
    deduplicated = trades.groupBy("trade_id", "symbol").agg(
        F.min(sort_key).alias("kept"),
        count("*").alias("copies"),
        (F.min(payload) != F.max(payload)).alias("conflicting"),
    )
    return deduplicated.select("*", "kept.*").select(
        *TRADE.names, "copies", "conflicting"
    )


def overwrite_deduplicated(trades: DataFrame, table: PartitionedTable) -> None:
    """Overwrite all of ``table`` with the result of :func:`deduplicate_trades` on ``trades``."""
    table.create()
    table.replace(
        deduplicate_trades(trades), table.partitions(), table.loads_read_by(trades)
    )


def _find_matching_stored_rows(
    table: PartitionedTable, changes: DataFrame
) -> DataFrame:
    """Return the key and trade time of the stored rows whose key appears in ``changes``.

    Trade ids are sequential, so a log spans few id buckets. Filtering by bucket first keeps the rest of the
    table out of the shuffle.
    """
    id_bucket = shiftright("trade_id", ID_BUCKET_BITS).alias("stretch")
    buckets = materialize(changes.select("symbol", id_bucket).distinct())
    candidates = (
        table.read()
        .select(*TRADE_KEY, "trade_time", id_bucket)
        .join(buckets, buckets.columns, "left_semi")
    )
    return (
        candidates.select(*TRADE_KEY, "trade_time")
        .distinct()
        .join(changes, list(TRADE_KEY), "left_semi")
    )


def merge_log(messages: DataFrame, table: PartitionedTable) -> DataFrame:
    """Upsert and return the latest logged version of each trade, with ``outcome`` 'updated' or 'inserted'.

    Only partitions with added or removed rows are rewritten. A merged trade's ``processed_at`` is its log
    append time, which makes the merge idempotent.
    """
    table.create()
    join_keys = list(TRADE_KEY)
    version = struct(
        *ARRIVAL_ORDER, "price", "quantity", "event_time_ms", "trade_time_ms"
    )
    latest = (
        clean_trades(messages)
        .groupBy("trade_id", "symbol")
        .agg(F.max(version).alias("latest"))
    )
    changes = materialize(
        with_timestamps(
            latest.select(*join_keys, "latest.*"), col("appended_at")
        ).select(TRADE.names)
    )
    matched = materialize(_find_matching_stored_rows(table, changes))
    updated = matched.select(*join_keys, lit("updated").alias("outcome")).distinct()
    merged = changes.join(updated, join_keys, "left").fillna({"outcome": "inserted"})
    partitions = table.partitions_of(
        matched.select("trade_time").union(changes.select("trade_time"))
    )
    upserts = conform_to_schema(merged, table.schema)
    table.rewrite(
        partitions,
        lambda stored: stored.join(matched, join_keys, "left_anti").unionByName(
            upserts
        ),
    )
    return merged


def archive(trades: DataFrame, table: PartitionedTable) -> None:
    """Overwrite only the date partitions covered by ``trades`` with compacted files sorted by symbol and time.

    ``trades`` may be read from ``table`` itself, in which case rows appended after that read are preserved.
    """
    table.create()
    table.replace(
        table.compacted(trades, "symbol", "trade_time"),
        loads=table.loads_read_by(trades),
    )


def build_manifest(trades: DataFrame) -> DataFrame:
    """Compute summary statistics per date and symbol for reconciling an archive with its source."""
    return trades.groupBy(to_date("trade_time").alias("trade_date"), "symbol").agg(
        count("*").alias("row_count"),
        total("quantity").alias("total_volume"),
        F.min("trade_id").alias("min_trade_id"),
        F.max("trade_id").alias("max_trade_id"),
        F.min("trade_time").alias("first_trade_time"),
        F.max("trade_time").alias("last_trade_time"),
    )


def expired_bar_table(spark: SparkSession, path: str) -> PartitionedTable:
    """Open the table of partial candles written by :func:`expire_trades`. Read it through :func:`expired_candles`."""
    return open_candle_table(spark, path, EXPIRED_BAR)


def expire_trades(
    trades: DailyTable,
    bars: PartitionedTable,
    retention_seconds: int = DAY,
    window_seconds: int = MINUTE,
) -> None:
    """Replace trades more than ``retention_seconds`` before the start of the latest trade's window with candles.

    Candles are written before any trade is deleted, keyed by the latest rewrite of their source partition. If a
    run fails between those steps, the retry sees the same rewrite and overwrites the same candles. Late trades
    that arrive after a completed run are keyed by a newer rewrite, so they add to the candles instead of
    replacing them.
    """
    trades.create()
    bars.create()
    latest_time = trades.read_newest(1).agg(F.max("trade_time")).first()[0]
    if latest_time is None:
        return
    cutoff = (
        latest_time
        - (latest_time - EPOCH) % timedelta(seconds=window_seconds)
        - timedelta(seconds=retention_seconds)
    )
    days = trades.days_between(datetime.min, cutoff)
    is_expired = col("trade_time") < time_literal(cutoff)
    affected_partitions = trades.partitions_of(trades.read(days).filter(is_expired))
    rewrites = [
        max(trades.loads(day, f"{REWRITE_PREFIX}*"), default=(day, "none"))
        for day in affected_partitions
    ]
    source_rewrite = create_map(*[lit(name) for load in rewrites for name in load])[
        trades.partition
    ]

    def roll_up_expired(stored: DataFrame) -> DataFrame:
        expired = filter_non_null_amounts(stored.filter(is_expired)).withColumn(
            "source_rewrite", source_rewrite
        )
        partials = aggregate_windows(
            expired,
            window_seconds,
            partial_candle_aggs(),
            keys=("symbol", "source_rewrite"),
        )
        bars.upsert(materialize(partials), [*CANDLE_KEY, "source_rewrite"])
        return stored.filter(~is_expired)

    if affected_partitions:
        trades.rewrite(affected_partitions, roll_up_expired)


def expired_candles(bars: PartitionedTable) -> DataFrame:
    """Merge the partial candles in an :func:`expired_bar_table` into one candle per symbol and window."""
    return finalize_candles(bars.read().groupBy(WINDOW.names).agg(*merge_candle_aggs()))
