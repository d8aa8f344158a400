"""Log streaming query progress, including input rows and late rows dropped by the watermark.

Spark counts dropped rows after partially aggregating a batch by symbol and window. Each dropped row is therefore
one candle update, which may represent several trades; the audited candle job counts the individual trades.
"""

import logging
from collections.abc import Iterator
from contextlib import contextmanager
from threading import Condition

from pyspark.sql import SparkSession
from pyspark.sql.streaming import StreamingQueryListener
from pyspark.sql.streaming.listener import StreamingQueryProgress

# Listener events are asynchronous, so wait up to this long for a finished query's final events.
LAST_EVENT_TIMEOUT_SECONDS = 5

logger = logging.getLogger(__name__)


def _count_dropped_late_rows(progress: StreamingQueryProgress) -> int:
    return sum(
        operator.numRowsDroppedByWatermark for operator in progress.stateOperators
    )


class _ProgressListener(StreamingQueryListener):
    def __init__(self):
        self.running = set()
        self.changed = Condition()

    def onQueryStarted(self, event) -> None:
        logger.info("job %s started", event.id)
        self.running.add(event.runId)

    def onQueryProgress(self, event) -> None:
        progress = event.progress
        message = "job %s, batch %d: read %d rows in %d ms, dropped %d late updates"
        logger.info(
            message,
            progress.id,
            progress.batchId,
            progress.numInputRows,
            progress.batchDuration,
            _count_dropped_late_rows(progress),
        )

    def onQueryTerminated(self, event) -> None:
        logger.info("job %s %s", event.id, "failed" if event.exception else "stopped")
        with self.changed:
            self.running.discard(event.runId)
            self.changed.notify_all()


@contextmanager
def logging_progress(spark: SparkSession) -> Iterator[None]:
    """Log one line per micro-batch for every streaming query that runs inside the block."""
    listener = _ProgressListener()
    spark.streams.addListener(listener)
    try:
        yield
    finally:
        with listener.changed:
            listener.changed.wait_for(
                lambda: not listener.running, LAST_EVENT_TIMEOUT_SECONDS
            )
        spark.streams.removeListener(listener)
