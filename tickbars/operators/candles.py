"""Open, high, low, close and volume (OHLCV) candles and average-price bars.

A *partial* candle stores its first and last trade instead of just their prices. Merging partials is
associative and commutative, which allows map-side aggregation before the shuffle and lets stored
candles be updated with late-arriving trades.
"""

from collections.abc import Sequence
from math import gcd

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    explode,
    expr,
    lit,
    max_by,
    min_by,
    sequence,
    struct,
)

from tickbars.functions.amounts import exact_mean, to_amount, total
from tickbars.functions.columns import ColumnOrName, floor_div
from tickbars.functions.times import (
    MICROS_PER_SECOND,
    floor_time,
    from_instant,
    from_micros,
    add_seconds,
    time_window,
    to_micros,
)
from tickbars.operators.trades import TRADE_ORDER
from tickbars.schemas import OHLCV, TIMESTAMP, WINDOW
from tickbars.session import get_shuffle_partitions

CANDLE_SECONDS = 5
DELAY_SECONDS = 10
CANDLE_KEY = ("symbol", "window_start")
ARRIVAL_ORDER = ("appended_at", "log_partition", "log_offset")
# Size of the time blocks used to merge sliding candles, in window lengths.
WINDOWS_PER_BLOCK = 60


def partial_candle_aggs(order_by: Sequence[str] = TRADE_ORDER) -> list[Column]:
    """Return aggregate expressions that build a partial candle from a group of trades."""
    return [
        F.min(struct(*order_by)).alias("first_trade"),
        F.max(struct(*order_by)).alias("last_trade"),
        F.max("price").alias("high_price"),
        F.min("price").alias("low_price"),
        total("quantity").alias("total_volume"),
        count("*").alias("trade_count"),
    ]


def merge_candle_aggs() -> list[Column]:
    """Return aggregate expressions that merge a group of partial candles into one."""
    return [
        F.min("first_trade").alias("first_trade"),
        F.max("last_trade").alias("last_trade"),
        F.max("high_price").alias("high_price"),
        F.min("low_price").alias("low_price"),
        total("total_volume").alias("total_volume"),
        F.sum("trade_count").alias("trade_count"),
    ]


def rollup_candle_aggs() -> list[Column]:
    """Return aggregate expressions that roll up finalized candles from distinct windows. Cheaper than merging partials."""
    return [
        min_by("open_price", "window_start").alias("open_price"),
        F.max("high_price").alias("high_price"),
        F.min("low_price").alias("low_price"),
        max_by("close_price", "window_start").alias("close_price"),
        total("total_volume").alias("total_volume"),
        F.sum("trade_count").alias("trade_count"),
    ]


def ohlc_columns() -> list[Column]:
    """Return the open, high, low and close columns of a partial candle."""
    return [
        col("first_trade.price").alias("open_price"),
        col("high_price"),
        col("low_price"),
        col("last_trade.price").alias("close_price"),
    ]


def flatten_window(df: DataFrame) -> DataFrame:
    """Replace the ``window`` struct with timezone-naive ``window_start`` and ``window_end`` columns."""
    is_ntz = df.schema["window"].dataType["start"].dataType == TIMESTAMP
    to_ntz = col if is_ntz else from_instant
    bounds = [
        to_ntz(f"window.{field}").alias(f"window_{field}") for field in ("start", "end")
    ]
    return df.select(*bounds, "*").drop("window")


def aggregate_windows(
    df: DataFrame,
    seconds: int,
    aggs: Sequence[Column],
    time: str = "trade_time",
    keys: Sequence[str] = ("symbol",),
) -> DataFrame:
    """Compute ``aggs`` per key and non-empty tumbling window, adding ``window_start`` and ``window_end``."""
    if df.isStreaming:
        return flatten_window(df.groupBy(*keys, time_window(time, seconds)).agg(*aggs))
    # Batch queries need no window struct. A plain start timestamp sorts faster, and downstream joins can reuse its shuffle.
    aggregated = df.groupBy(*keys, floor_time(time, seconds).alias("window_start")).agg(
        *aggs
    )
    return aggregated.withColumn("window_end", add_seconds("window_start", seconds))


def partial_candles(
    trades: DataFrame, seconds: int = CANDLE_SECONDS, *extra_aggs: Column
) -> DataFrame:
    """Build one partial candle per symbol and non-empty window, including any ``extra_aggs``."""
    return aggregate_windows(trades, seconds, [*partial_candle_aggs(), *extra_aggs])


def finalize_candles(partials: DataFrame, *extra_columns: ColumnOrName) -> DataFrame:
    """Convert partial candles to the storage schema. Volumes that overflow the column type become null."""
    volume = to_amount("total_volume").alias("total_volume")
    return partials.select(
        *WINDOW.names, *ohlc_columns(), volume, "trade_count", *extra_columns
    )


def ohlcv_candles(trades: DataFrame, seconds: int = CANDLE_SECONDS) -> DataFrame:
    """Build one candle per symbol and non-empty window. Open and close follow trade order, not arrival order."""
    return finalize_candles(partial_candles(trades, seconds))


def sliding_candles(
    trades: DataFrame, seconds: int = 60, slide_seconds: int = CANDLE_SECONDS
) -> DataFrame:
    """Build sliding-window candles, one starting at every multiple of ``slide_seconds``.

    Trades are pre-aggregated once into small panes. Each pane is shuffled to the time blocks in which its
    windows start and only then exploded per window, so the overlap does not multiply the shuffle size.
    """
    if slide_seconds > seconds:
        raise ValueError(
            f"a slide of {slide_seconds} seconds would leave gaps between {seconds}-second windows"
        )
    window_micros = seconds * MICROS_PER_SECOND
    slide_micros = slide_seconds * MICROS_PER_SECOND
    block_micros = WINDOWS_PER_BLOCK * window_micros
    pane_start = to_micros("window_start")
    panes = partial_candles(trades, gcd(seconds, slide_seconds)).select(
        *CANDLE_KEY,
        *ohlc_columns(),
        "total_volume",
        "trade_count",
        (
            (floor_div(pane_start - window_micros, slide_micros) + 1) * slide_micros
        ).alias("first_start"),
        (floor_div(pane_start, slide_micros) * slide_micros).alias("last_start"),
    )
    merged = (
        panes.withColumn(
            "block",
            explode(
                sequence(
                    floor_div("first_start", block_micros),
                    floor_div("last_start", block_micros),
                )
            ),
        )
        .repartition(get_shuffle_partitions(trades.sparkSession), "symbol", "block")
        .withColumn(
            "start", explode(sequence("first_start", "last_start", lit(slide_micros)))
        )
        .filter(floor_div("start", block_micros) == col("block"))
        .groupBy("symbol", "block", "start")
        .agg(*rollup_candle_aggs())
    )
    output_columns = {
        "window_start": from_micros("start"),
        "window_end": from_micros(col("start") + window_micros),
        "total_volume": to_amount("total_volume"),
    }
    return merged.withColumns(output_columns).select(*WINDOW.names, *OHLCV.names)


def arrival_order_candles(
    trades: DataFrame, seconds: int = CANDLE_SECONDS
) -> DataFrame:
    """Build candles with open and close in log arrival order; ``order_matters`` flags those that differ in trade order."""
    arrival_key = struct(*ARRIVAL_ORDER, "price")
    partials = partial_candles(
        trades,
        seconds,
        F.min(arrival_key).alias("first_in"),
        F.max(arrival_key).alias("last_in"),
    )
    arrival_columns = {
        "order_matters": expr(
            "first_in.price <> first_trade.price OR last_in.price <> last_trade.price"
        ),
        "first_trade": col("first_in"),
        "last_trade": col("last_in"),
    }
    return finalize_candles(partials.withColumns(arrival_columns), "order_matters")


def avg_price_bars(trades: DataFrame, seconds: int = CANDLE_SECONDS) -> DataFrame:
    """Compute the unweighted mean price, total volume and trade count per symbol and non-empty window."""
    aggs = [
        exact_mean(total("price"), count("*")).alias("avg_price"),
        to_amount(total("quantity")).alias("total_volume"),
        count("*").alias("trade_count"),
    ]
    bars = aggregate_windows(trades, seconds, aggs)
    return bars.select(*WINDOW.names, "avg_price", "total_volume", "trade_count")
