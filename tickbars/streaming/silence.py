"""Inactivity alerts for active symbols that stop trading while other symbols continue to trade."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, window
from pyspark.sql.streaming import StreamingQuery

from tickbars.functions.times import (
    MINUTE,
    from_instant,
    from_millis,
    add_seconds,
    time_window,
)
from tickbars.operators.candles import CANDLE_SECONDS, DELAY_SECONDS
from tickbars.operators.trades import candle_trades
from tickbars.schemas import LONG, TEXT, TIMESTAMP, build_schema
from tickbars.sources.tables import Sink
from tickbars.streaming.candles import TRIGGER_SECONDS, with_watermark
from tickbars.streaming.runner import Batch, Run, cached, start

MIN_ACTIVE_TRADES = 10

INACTIVITY_ALERT = build_schema(
    symbol=TEXT, silent_from=TIMESTAMP, last_trade_time=TIMESTAMP, recent_trades=LONG
)


def start_inactivity_alert_job(
    messages: DataFrame,
    alert_sink: Sink,
    run: Run,
    inactivity_seconds: int = MINUTE,
    min_trades: int = MIN_ACTIVE_TRADES,
    window_seconds: int = CANDLE_SECONDS,
    delay_seconds: int = DELAY_SECONDS,
) -> StreamingQuery:
    """Alert once when a symbol has at least ``min_trades`` in ``inactivity_seconds``, then none for an equal period.

    Inactivity is measured from the end of the symbol's last tumbling window (``window_seconds``) containing a trade.
    Another symbol must trade in the second half of the inactive period, which distinguishes a trading halt from a
    feed outage. Each candidate start time is the midpoint of a sliding window, so the advancing watermark emits the
    alert and evicts the state without requiring another trade for that symbol.
    """
    if inactivity_seconds % window_seconds:
        raise ValueError(
            f"{window_seconds}-second windows do not add up to {inactivity_seconds} seconds"
        )
    trades = with_watermark(candle_trades(messages), delay_seconds)
    counts = trades.groupBy("symbol", time_window("trade_time", window_seconds)).agg(
        count("*").alias("trades"),
        from_millis(F.max("trade_time_ms")).alias("traded_at"),
    )
    windowed = counts.withColumn(
        "span",
        window(
            "window", f"{2 * inactivity_seconds} seconds", f"{window_seconds} seconds"
        ),
    )
    midpoint = add_seconds(from_instant("span.start"), inactivity_seconds)
    activity = windowed.groupBy("symbol", "span").agg(
        F.sum("trades").alias("recent_trades"),
        F.max("traded_at").alias("last_trade_time"),
    )
    last_trade_time = col("last_trade_time")
    silent_from = col("silent_from")
    is_halted = (
        (last_trade_time >= add_seconds(silent_from, -window_seconds))
        & (last_trade_time < silent_from)
        & (col("recent_trades") >= min_trades)
    )
    is_active = last_trade_time >= add_seconds(silent_from, inactivity_seconds // 2)

    def write_batch(batch: Batch) -> None:
        with cached(batch.rows) as df:
            # The count also evaluates the entire batch, which Spark requires to commit its state.
            if df.filter(is_halted).count():
                active_windows = df.filter(is_active).select("silent_from").distinct()
                alert_sink.append(
                    df.filter(is_halted).join(
                        active_windows, "silent_from", "left_semi"
                    ),
                    batch.load_id,
                )

    alert_sink.create()
    return start(
        activity.withColumn("silent_from", midpoint).filter(is_halted | is_active),
        write_batch,
        run,
        TRIGGER_SECONDS,
    )
