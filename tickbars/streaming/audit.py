"""The candle job with per-batch audit metrics: messages read, late trades dropped and candles written."""

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_if,
    greatest,
    isnotnull,
    isnull,
    lit,
    when,
)
from pyspark.sql.streaming import StreamingQuery

from tickbars.functions.columns import floor_div
from tickbars.operators.candles import CANDLE_SECONDS, DELAY_SECONDS
from tickbars.operators.messages import decode_messages
from tickbars.operators.trades import is_valid_candle_input
from tickbars.schemas import LONG, TEXT, build_schema
from tickbars.sources.tables import ParquetTable, Sink
from tickbars.streaming.candles import TRIGGER_SECONDS, stream_final_candles
from tickbars.streaming.runner import Batch, Run, cached, start

CANDLE_BATCH = build_schema(
    batch_id=LONG,
    message_count=LONG,
    dropped_trades=LONG,
    candle_rows=LONG,
    candle_trades=LONG,
    status=TEXT,
)
# Adds the maximum event time before and after the batch, which later batches use to identify late trades.
CANDLE_AUDIT = build_schema(CANDLE_BATCH, newest_before_ms=LONG, newest_ms=LONG)


def start_audited_candle_job(
    messages: DataFrame,
    table: Sink,
    audit_table: ParquetTable,
    run: Run,
    seconds: int = CANDLE_SECONDS,
    delay_seconds: int = DELAY_SECONDS,
) -> StreamingQuery:
    """Append finalized candles to ``table`` and one row per batch to ``audit_table``. Both writes are idempotent.

    Spark counts dropped rows only after partial aggregation and retains metrics for few batches. Each message's
    trade time is therefore passed to the sink with the candles, and the sink applies Spark's late-data rule: a trade
    is dropped if the previous batch's watermark had already reached the end of its window.
    """
    event_times = decode_messages(messages).select(
        when(is_valid_candle_input(), col("trade_time_ms")).alias("traded_ms")
    )
    window_expiry_ms = (
        floor_div("traded_ms", seconds * 1000) + 1
    ) * seconds * 1000 + delay_seconds * 1000

    def write_batch(batch: Batch) -> None:
        prev_audit = (
            audit_table.read_load(batch.previous_load_id)
            .select("newest_before_ms", "newest_ms")
            .first()
        )
        late_cutoff_ms, prev_max_event_ms = (
            lit(millis).cast(LONG) for millis in prev_audit or (None, None)
        )
        with cached(batch.rows) as batch_df:
            metrics = batch_df.agg(
                count_if(isnull("trade_count")).alias("message_count"),
                count_if(window_expiry_ms <= late_cutoff_ms).alias("dropped_trades"),
                count("trade_count").alias("candle_rows"),
                coalesce(F.sum("trade_count"), lit(0)).alias("candle_trades"),
                prev_max_event_ms.alias("newest_before_ms"),
                greatest(prev_max_event_ms, F.max("traded_ms")).alias("newest_ms"),
            ).first()
            if metrics.candle_rows:
                table.append(batch_df.filter(isnotnull("trade_count")), batch.load_id)
        record = metrics.asDict() | {
            "batch_id": batch.number,
            "status": "written" if metrics.candle_rows else "no data",
        }
        audit_table.append(
            audit_table.spark.createDataFrame(pa.Table.from_pylist([record])),
            batch.load_id,
        )

    table.create()
    audit_table.create()
    stream_df = stream_final_candles(messages, seconds, delay_seconds).unionByName(
        event_times, allowMissingColumns=True
    )
    return start(stream_df, write_batch, run, TRIGGER_SECONDS)
