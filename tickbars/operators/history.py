"""Regular time series from the candle table, which has no primary key and may hold several versions of a window."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    explode,
    last,
    lit,
    log,
    sequence,
    struct,
    timestamp_add,
    when,
)

from tickbars.functions.amounts import ratio
from tickbars.functions.columns import floor_div
from tickbars.functions.times import (
    MICROS_PER_SECOND,
    MINUTE,
    floor_time,
    micros_between,
    add_seconds,
)
from tickbars.operators.candles import (
    CANDLE_KEY,
    CANDLE_SECONDS,
    aggregate_windows,
    rollup_candle_aggs,
)
from tickbars.operators.ordered import OrderedSeries, with_range_windows
from tickbars.schemas import AMOUNT, OHLCV

OHLC_COLUMNS = ("open_price", "high_price", "low_price", "close_price")


def get_latest_versions(
    candles: DataFrame, columns: Sequence[str] = ("window_end", *OHLCV.names)
) -> DataFrame:
    """Deduplicate by symbol and window, keeping the latest ``processed_at`` and breaking ties by the greatest ``columns``."""
    latest = candles.groupBy(*CANDLE_KEY).agg(
        F.max(struct("processed_at", *columns)).alias("latest")
    )
    return latest.select(*CANDLE_KEY, *[f"latest.{name}" for name in columns])


def get_complete_candles(candles: DataFrame) -> DataFrame:
    """Drop rows containing nulls, then return the latest version of each window."""
    return get_latest_versions(candles.dropna())


def get_close_prices(candles: DataFrame, *extra_columns: str) -> DataFrame:
    """Return the latest positive ``close_price`` of each window, with ``extra_columns`` from the same row."""
    return get_latest_versions(
        candles.filter("close_price > 0"), ("close_price", *extra_columns)
    )


def minute_returns(candles: DataFrame) -> DataFrame:
    """Compute ``log_return`` per symbol and ``minute_start`` where both that minute and the previous one have a close."""
    latest_candle = F.max(struct("window_start", "processed_at", "close_price"))
    minute_closes = (
        candles.filter("close_price > 0")
        .groupBy("symbol", floor_time("window_start", MINUTE).alias("minute_start"))
        .agg(latest_candle["close_price"].alias("close_price"))
    )
    last_close = last(struct("minute_start", "close_price"))
    lagged = with_range_windows(
        minute_closes,
        "minute_start",
        lambda window_until: {"prior": last_close.over(window_until(-MINUTE))},
        back=MINUTE,
    )
    return lagged.filter(
        add_seconds("prior.minute_start", MINUTE) == col("minute_start")
    ).select(
        "symbol",
        "minute_start",
        log(ratio("close_price", "prior.close_price")).alias("log_return"),
    )


def roll_up(candles: DataFrame, seconds: int) -> DataFrame:
    """Roll up deduplicated candles to a coarser interval, summing ``candle_count`` if the input has it."""
    candle_count = col("candle_count") if "candle_count" in candles.columns else lit(1)
    aggs = [*rollup_candle_aggs(), F.sum(candle_count).alias("candle_count")]
    return aggregate_windows(candles, seconds, aggs, time="window_start")


def fill_gaps(
    candles: DataFrame, seconds: int = CANDLE_SECONDS, max_gap_seconds: int = 5 * MINUTE
) -> DataFrame:
    """Forward-fill gaps in deduplicated candles with zero-volume candles at the previous close.

    Only gaps between candles that start at most ``max_gap_seconds`` apart are filled.
    """
    lagged = (
        OrderedSeries.of_bars(candles).with_previous("window_start", "close_price").rows
    )
    gap = micros_between("previous_window_start", "window_start")
    missing_count = when(
        gap <= max_gap_seconds * MICROS_PER_SECOND,
        floor_div(gap - 1, seconds * MICROS_PER_SECOND),
    )
    exploded = lagged.withColumn(
        "step", explode(sequence(lit(0), missing_count.otherwise(0)))
    )
    is_filled = col("step") > 0
    fill_values = {
        "window_start": timestamp_add(
            "SECOND", col("step") * seconds, "previous_window_start"
        ),
        **dict.fromkeys(OHLC_COLUMNS, col("previous_close_price")),
        "total_volume": lit(0).cast(AMOUNT),
        "trade_count": lit(0),
    }
    columns = [
        when(is_filled, value).otherwise(col(name)).alias(name)
        for name, value in fill_values.items()
    ]
    return exploded.select("symbol", *columns, is_filled.alias("is_filled"))
