"""Streaming jobs that aggregate the trade log into candles and other bars.

The watermark is global: a window closes once the latest trade of *any* symbol is ``delay_seconds`` past its end.
Until then late trades are merged into it; afterwards they are dropped. Open windows remain in the checkpointed
state when a job stops.
"""

from math import gcd

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    col,
    count,
    timestamp_millis,
    try_subtract,
    window,
    window_time,
)
from pyspark.sql.streaming import StreamingQuery

from tickbars.functions.times import MINUTE, from_millis, now, time_window, to_millis
from tickbars.operators import candles
from tickbars.operators.candles import CANDLE_SECONDS, DELAY_SECONDS
from tickbars.operators.trades import candle_trades
from tickbars.schemas import CANDLE, LOG_POSITION, LONG, TEXT, TIMESTAMP, build_schema
from tickbars.sources.tables import Sink
from tickbars.streaming.runner import Run, start_appending

TRIGGER_SECONDS = 5
MAX_AHEAD_MS = 60_000

ROLLUP_CANDLE = build_schema(CANDLE, candle_count=LONG)
FUTURE_TRADE = build_schema(
    LOG_POSITION, symbol=TEXT, trade_id=LONG, trade_time=TIMESTAMP, ahead_ms=LONG
)


def with_watermark(trades: DataFrame, delay_seconds: int = DELAY_SECONDS) -> DataFrame:
    """Set ``trade_time`` as the event-time column, with a watermark delay of ``delay_seconds``."""
    timestamped_df = trades.withColumn("trade_time", timestamp_millis("trade_time_ms"))
    return timestamped_df.withWatermark("trade_time", f"{delay_seconds} seconds")


def _append_bars(bars: DataFrame, table: Sink, run: Run) -> StreamingQuery:
    return start_appending(
        bars.withColumn("processed_at", now()), table, run, TRIGGER_SECONDS
    )


def stream_final_candles(
    messages: DataFrame,
    seconds: int = CANDLE_SECONDS,
    delay_seconds: int = DELAY_SECONDS,
) -> DataFrame:
    """Return a stream that emits each candle once, when its window closes, with a ``processed_at`` timestamp."""
    trades = with_watermark(candle_trades(messages), delay_seconds)
    return candles.ohlcv_candles(trades, seconds).withColumn("processed_at", now())


def start_candle_job(
    messages: DataFrame,
    table: Sink,
    run: Run,
    seconds: int = CANDLE_SECONDS,
    delay_seconds: int = DELAY_SECONDS,
) -> StreamingQuery:
    """Append the output of :func:`stream_final_candles` to a table."""
    return start_appending(
        stream_final_candles(messages, seconds, delay_seconds),
        table,
        run,
        TRIGGER_SECONDS,
    )


def start_price_bar_job(
    messages: DataFrame,
    table: Sink,
    run: Run,
    seconds: int = CANDLE_SECONDS,
    delay_seconds: int = DELAY_SECONDS,
) -> StreamingQuery:
    """Append each average-price bar once, when its window closes."""
    trades = with_watermark(candle_trades(messages), delay_seconds)
    return _append_bars(candles.avg_price_bars(trades, seconds), table, run)


def start_deduped_candle_job(
    messages: DataFrame,
    table: Sink,
    run: Run,
    seconds: int = CANDLE_SECONDS,
    delay_seconds: int = DELAY_SECONDS,
) -> StreamingQuery:
    """Start a candle job that deduplicates redelivered trades. A trade stays in state only while its window is open."""
    trades = with_watermark(candle_trades(messages), delay_seconds)
    windowed_df = trades.withColumn("window", time_window("trade_time", seconds))
    # window_time expires at the same watermark as the window, and a timestamp is cheaper to shuffle than a struct.
    keyed_df = windowed_df.withColumn("last_instant", window_time("window"))
    # Unlike dropDuplicates, groupBy combines duplicates before the shuffle, and a trade is late only if its window is.
    dedup_keys = (
        "symbol",
        "last_instant",
        "trade_time_ms",
        "trade_id",
        "price",
        "quantity",
    )
    deduped_df = (
        keyed_df.groupBy(*dedup_keys)
        .count()
        .withColumn("trade_time", from_millis("trade_time_ms"))
    )
    partials = deduped_df.groupBy("symbol", "last_instant").agg(
        *candles.partial_candle_aggs()
    )
    partials = partials.withColumn("window", time_window("last_instant", seconds))
    return _append_bars(
        candles.finalize_candles(candles.flatten_window(partials)), table, run
    )


def start_rollup_job(
    messages: DataFrame,
    table: Sink,
    run: Run,
    seconds: int = CANDLE_SECONDS,
    delay_seconds: int = DELAY_SECONDS,
    rollup_seconds: int = MINUTE,
) -> StreamingQuery:
    """Roll up finalized candles into longer windows; ``candle_count`` is the number of source candles in each."""
    if rollup_seconds % seconds:
        raise ValueError(
            f"{seconds}-second candles do not add up to {rollup_seconds} seconds"
        )
    trades = with_watermark(candle_trades(messages), delay_seconds)
    partials = trades.groupBy("symbol", time_window("trade_time", seconds)).agg(
        *candles.partial_candle_aggs()
    )
    rollups = partials.groupBy("symbol", time_window("window", rollup_seconds)).agg(
        *candles.merge_candle_aggs(), count("*").alias("candle_count")
    )
    return _append_bars(
        candles.finalize_candles(candles.flatten_window(rollups), "candle_count"),
        table,
        run,
    )


def start_sliding_candle_job(
    messages: DataFrame,
    table: Sink,
    run: Run,
    seconds: int = MINUTE,
    slide_seconds: int = CANDLE_SECONDS,
    delay_seconds: int = DELAY_SECONDS,
) -> StreamingQuery:
    """Append sliding-window candles, one per slide interval, as their windows close."""
    trades = with_watermark(candle_trades(messages), delay_seconds)
    panes = trades.groupBy(
        "symbol", time_window("trade_time", gcd(seconds, slide_seconds))
    )
    sliding_window = window("window", f"{seconds} seconds", f"{slide_seconds} seconds")
    merged_df = (
        panes.agg(*candles.partial_candle_aggs())
        .groupBy("symbol", sliding_window)
        .agg(*candles.merge_candle_aggs())
    )
    return _append_bars(
        candles.finalize_candles(candles.flatten_window(merged_df)), table, run
    )


def start_guarded_candle_job(
    messages: DataFrame,
    table: Sink,
    quarantine: Sink,
    run: Run,
    seconds: int = CANDLE_SECONDS,
    delay_seconds: int = DELAY_SECONDS,
    max_ahead_ms: int = MAX_AHEAD_MS,
) -> list[StreamingQuery]:
    """Start a candle job that excludes trades timestamped more than ``max_ahead_ms`` after their log append time.

    These go to ``quarantine``, since a single one would advance the watermark and close every symbol's open windows.
    """
    trades = candle_trades(messages).withColumn(
        "ahead_ms", try_subtract("trade_time_ms", to_millis("appended_at"))
    )
    is_future_dated = col("ahead_ms") > max_ahead_ms
    valid_trades = with_watermark(trades.filter(~is_future_dated), delay_seconds)
    return [
        start_appending(
            trades.filter(is_future_dated),
            quarantine,
            run.stage("quarantine"),
            TRIGGER_SECONDS,
        ),
        _append_bars(
            candles.ohlcv_candles(valid_trades, seconds), table, run.stage("candles")
        ),
    ]
