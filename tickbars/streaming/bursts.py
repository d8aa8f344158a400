"""Detect trading bursts by grouping each symbol's trades into session windows."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import count, session_window
from pyspark.sql.streaming import StreamingQuery

from tickbars.functions.amounts import total
from tickbars.functions.times import from_millis
from tickbars.operators.candles import DELAY_SECONDS
from tickbars.operators.trades import candle_trades
from tickbars.schemas import AMOUNT, LONG, TEXT, TIMESTAMP, TOTAL, build_schema
from tickbars.session import setting
from tickbars.sources.tables import Sink
from tickbars.streaming.candles import TRIGGER_SECONDS, with_watermark
from tickbars.streaming.runner import Run, start_appending

SESSION_GAP_SECONDS = 5
MERGE_LOCAL_SESSIONS_KEY = (
    "spark.sql.streaming.sessionWindow.merge.sessions.in.local.partition"
)

BURST = build_schema(
    symbol=TEXT,
    first_trade_time=TIMESTAMP,
    last_trade_time=TIMESTAMP,
    high_price=AMOUNT,
    low_price=AMOUNT,
    total_volume=TOTAL,
    trade_count=LONG,
)


def start_burst_job(
    messages: DataFrame,
    table: Sink,
    run: Run,
    gap_seconds: int = SESSION_GAP_SECONDS,
    delay_seconds: int = DELAY_SECONDS,
) -> StreamingQuery:
    """Append each burst once the watermark closes its session. A gap of exactly ``gap_seconds`` does not split it."""
    trades = with_watermark(candle_trades(messages), delay_seconds)
    bursts = trades.groupBy(
        "symbol", session_window("trade_time", f"{gap_seconds} seconds")
    ).agg(
        from_millis(F.min("trade_time_ms")).alias("first_trade_time"),
        from_millis(F.max("trade_time_ms")).alias("last_trade_time"),
        F.max("price").alias("high_price"),
        F.min("price").alias("low_price"),
        total("quantity").alias("total_volume"),
        count("*").alias("trade_count"),
    )
    # Symbol is the only shuffle key. Merge sessions locally first to reduce skew from high-volume symbols.
    with setting(messages.sparkSession, MERGE_LOCAL_SESSIONS_KEY, "true"):
        return start_appending(bursts, table, run, TRIGGER_SECONDS)
