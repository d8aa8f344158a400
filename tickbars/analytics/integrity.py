"""Data quality checks for the trade and candle tables, which have no primary keys."""

from decimal import Decimal

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrays_zip,
    bool_or,
    coalesce,
    col,
    count,
    explode,
    expr,
    greatest,
    inline,
    isnull,
    least,
    lit,
    shiftright,
    struct,
    when,
)

from tickbars.functions.amounts import (
    exceeds_relative_difference,
    is_multiple,
    with_precision_headroom,
)
from tickbars.functions.columns import all_not_null, labels_where
from tickbars.functions.times import MINUTE, floor_time, add_seconds
from tickbars.operators.candles import (
    CANDLE_KEY,
    CANDLE_SECONDS,
    ohlc_columns,
    partial_candles,
)
from tickbars.operators.history import OHLC_COLUMNS, get_latest_versions
from tickbars.operators.ordered import BLOCK_COLUMN, OrderedSeries
from tickbars.operators.quantiles import percentiles
from tickbars.operators.trades import TRADE_KEY, TRADE_ORDER, filter_non_null_amounts
from tickbars.schemas import OHLCV, TOTAL
from tickbars.workspace import materialize

OFF_MARKET_FRACTION = Decimal("0.05")
# Gap detection partitions trade IDs into blocks of 2**20 consecutive values.
ID_BLOCK_BITS = 20


def validate_candles(
    candles: DataFrame, window_seconds: int = CANDLE_SECONDS
) -> DataFrame:
    """Return one row per symbol, window and failed check (``fault``), with the window's row count (``copies``)."""
    row_violations = {
        "missing_value": ~all_not_null(*OHLC_COLUMNS, "total_volume"),
        "not_positive": least(*OHLCV.names) <= 0,
        "bad_range": (col("low_price") > least(*OHLC_COLUMNS))
        | (col("high_price") < greatest(*OHLC_COLUMNS)),
        "bad_window": (
            floor_time("window_start", window_seconds) != col("window_start")
        )
        | (add_seconds("window_start", window_seconds) != col("window_end")),
    }
    ohlcv = struct(*OHLCV.names)
    window_checks = (
        candles.withColumns(row_violations)
        .groupBy(*CANDLE_KEY)
        .agg(
            count("*").alias("copies"),
            (F.min(ohlcv) != F.max(ohlcv)).alias("conflicting"),
            *[bool_or(name).alias(name) for name in row_violations],
        )
    )
    violations = labels_where(
        repeated=col("copies") > 1,
        **{name: col(name) for name in ("conflicting", *row_violations)},
    )
    return window_checks.select(
        *CANDLE_KEY, explode(violations).alias("fault"), "copies"
    )


def reconcile_candles(
    trades: DataFrame, candles: DataFrame, window_seconds: int = CANDLE_SECONDS
) -> DataFrame:
    """Compare the latest version of each stored candle with the candle recomputed from stored trades."""
    recomputed = partial_candles(
        filter_non_null_amounts(trades), window_seconds
    ).select(
        *CANDLE_KEY,
        struct(*ohlc_columns(), "total_volume", "trade_count").alias("recomputed"),
    )
    stored = get_latest_versions(candles).withColumn(
        "total_volume", col("total_volume").cast(TOTAL)
    )
    stored = stored.select(*CANDLE_KEY, struct(*OHLCV.names).alias("stored"))
    joined = recomputed.join(stored, list(CANDLE_KEY), "full")

    def get_metric_or_zero(struct_col: str, field_name: str) -> Column:
        return when(isnull(struct_col), 0).otherwise(col(struct_col)[field_name])

    status = (
        when(isnull("recomputed"), "only_candles")
        .when(isnull("stored"), "only_trades")
        .when(col("recomputed") == col("stored"), "match")
        .otherwise("differs")
    )
    recomputed_volume, stored_volume = (
        with_precision_headroom(get_metric_or_zero(struct_col, "total_volume"))
        for struct_col in ("recomputed", "stored")
    )
    return joined.select(
        *CANDLE_KEY,
        status.alias("status"),
        (
            get_metric_or_zero("recomputed", "trade_count")
            - get_metric_or_zero("stored", "trade_count")
        ).alias("count_diff"),
        (recomputed_volume - stored_volume).cast(TOTAL).alias("volume_diff"),
    )


def _find_consecutive_id_ranges(trades: DataFrame) -> DataFrame:
    """Find consecutive ID ranges, split at multiples of 64. IDs are packed into 64-bit bitmaps for the shuffle."""
    bitmaps = trades.groupBy("symbol", expr("trade_id & -64").alias("base")).agg(
        expr("bit_or(shiftleft(1L, int(trade_id & 63)))").alias("bits")
    )

    def decode_ids(mask: str) -> Column:
        return expr(
            f"filter(sequence(base, base + 63), id -> getbit({mask}, int(id - base)) = 1)"
        )

    id_ranges = arrays_zip(
        decode_ids("bits & ~shiftleft(bits, 1)").alias("first_id"),
        decode_ids("bits & ~shiftrightunsigned(bits, 1)").alias("last_id"),
    )
    full_range = expr("array(named_struct('first_id', base, 'last_id', base + 63))")
    return bitmaps.select(
        "symbol", inline(when(col("bits") == -1, full_range).otherwise(id_ranges))
    )


def trade_id_gaps(trades: DataFrame) -> DataFrame:
    """Find missing ID ranges between each symbol's min and max ID, with the trade times before and after each gap."""
    id_ranges = OrderedSeries(
        _find_consecutive_id_ranges(trades).withColumn(
            BLOCK_COLUMN, shiftright("first_id", ID_BLOCK_BITS)
        ),
        ("first_id",),
    )
    gaps = id_ranges.with_previous("last_id").rows.filter(
        "previous_last_id + 1 < first_id"
    )
    gap_boundaries = materialize(
        gaps.selectExpr(
            "symbol",
            "previous_last_id + 1 AS first_missing_id",
            "first_id - 1 AS last_missing_id",
            "explode(array(previous_last_id, first_id)) AS trade_id",
        )
    )
    is_before_gap = col("trade_id") < col("first_missing_id")
    return (
        trades.join(gap_boundaries, list(TRADE_KEY))
        .groupBy("symbol", "first_missing_id", "last_missing_id")
        .agg(
            expr("try_subtract(last_missing_id, first_missing_id - 1)").alias(
                "missing_count"
            ),
            F.max(when(is_before_gap, col("trade_time"))).alias("time_before"),
            F.min(when(~is_before_gap, col("trade_time"))).alias("time_after"),
        )
    )


def bad_prints(
    trades: DataFrame, fraction: Decimal = OFF_MARKET_FRACTION, min_prices: int = 5
) -> DataFrame:
    """Return trades whose price is ``missing``, ``not_positive`` or ``off_market`` (far from the minute's median).

    Minutes are prefiltered by their min and max price, so medians are only computed where a bad print is possible.
    """
    minute_keys = ["symbol", "minute_start"]
    price = col("price")
    prints = trades.select(
        "symbol", *TRADE_ORDER, floor_time("trade_time", MINUTE).alias("minute_start")
    )
    price_ranges = prints.groupBy(minute_keys).agg(
        F.min(coalesce(price, lit(0))).alias("low"), F.max(price).alias("high")
    )
    candidate_minutes = materialize(
        price_ranges.filter(
            (col("low") <= 0) | exceeds_relative_difference("high", "low", fraction)
        ).select(minute_keys)
    )
    candidate_prints = materialize(
        prints.join(candidate_minutes, minute_keys, "left_semi")
    )
    medians = percentiles(
        candidate_prints.filter(price > 0), minute_keys, "price", {"median_price": 50}
    )
    reason = (
        when(price.isNull(), "missing")
        .when(price <= 0, "not_positive")
        .when(
            exceeds_relative_difference(price, "median_price", fraction), "off_market"
        )
    )
    return (
        candidate_prints.join(
            medians.filter(col("group_size") >= min_prices), minute_keys, "left"
        )
        .select(
            "symbol",
            "trade_id",
            "trade_time",
            "price",
            "median_price",
            reason.alias("reason"),
        )
        .filter("reason IS NOT NULL")
    )


def _violates_step_size(amount_col: str, step_col: str) -> Column:
    return when(col(step_col) > 0, ~is_multiple(amount_col, step_col))


def market_rule_violations(trades: DataFrame, markets: DataFrame) -> DataFrame:
    """Count trades per symbol that have an unknown symbol or violate the market's tick size or lot size."""
    rules = {
        "unknown_symbol": isnull("listed"),
        "off_tick": _violates_step_size("price", "tick_size"),
        "off_lot": _violates_step_size("quantity", "lot_size"),
    }
    enriched_trades = trades.join(
        markets.withColumn("listed", lit(True)), "symbol", "left"
    )
    invalid_trades = enriched_trades.filter(greatest(*rules.values()))
    return (
        invalid_trades.withColumn("violation", explode(labels_where(**rules)))
        .groupBy("symbol", "violation")
        .agg(
            count("*").alias("trade_count"),
            F.min("trade_time").alias("first_trade_time"),
            F.max("trade_time").alias("last_trade_time"),
        )
    )
