"""Ingest raw exchange frames into the trade log."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, when
from pyspark.sql.streaming import StreamingQuery

from tickbars.operators.frames import accepted_messages, parse_frames, rejects
from tickbars.sources.tables import Sink
from tickbars.streaming.runner import Batch, Run, cached, start


def start_ingest_job(
    frames: DataFrame, trade_log: Sink, quarantine: Sink, run: Run
) -> StreamingQuery:
    """Publish valid trade frames to the log and quarantine the rest with a rejection reason."""
    # Only rejected frames need the raw payload, so set it to null for the rest to reduce the cache size.
    parsed_df = parse_frames(frames).withColumn(
        "value", when(~col("accepted"), col("value"))
    )

    def write_batch(batch: Batch) -> None:
        with cached(batch.rows) as batch_df:
            trade_log.append(accepted_messages(batch_df), batch.load_id)
            quarantine.append(rejects(batch_df), batch.load_id)

    trade_log.create()
    quarantine.create()
    return start(parsed_df, write_batch, run)
