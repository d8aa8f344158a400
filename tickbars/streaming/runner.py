"""Helpers for starting streaming queries, configuring their triggers and awaiting termination."""

import time
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from typing import NamedTuple
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from tickbars.sources.location import Location
from tickbars.sources.tables import Sink
from tickbars.workspace import create_temp_dir

POLL_SECONDS = 0.05


class Run(NamedTuple):
    """Checkpoint and trigger settings for a streaming job.

    The ``checkpoint`` directory stores offsets and state, and must be on shared storage. A ``continuous`` job
    runs indefinitely on a processing-time trigger, whose interval ``interval_seconds`` overrides. Otherwise,
    the job processes the available data and stops.
    """

    checkpoint: str
    continuous: bool = False
    interval_seconds: float | None = None

    def stage(self, name: str) -> "Run":
        """Return a copy of these settings with a separate checkpoint subdirectory for the named job."""
        return self._replace(checkpoint=f"{self.checkpoint}/{name}")


def create_temp_run(spark: SparkSession) -> Run:
    """Create settings for a bounded run with a new checkpoint that is deleted when the application exits."""
    return Run(create_temp_dir(spark, "checkpoint"))


class Batch(NamedTuple):
    """A micro-batch whose ``load_id`` is stable across replays and unique across checkpoints."""

    rows: DataFrame
    number: int
    job_id: str

    @property
    def load_id(self) -> str:
        return f"{self.job_id}-{self.number}"

    @property
    def previous_load_id(self) -> str:
        return f"{self.job_id}-{self.number - 1}"


def start(
    stream_df: DataFrame,
    write_batch: Callable[[Batch], None],
    run: Run,
    interval_seconds: float = 0,
    output_mode: str = "append",
) -> StreamingQuery:
    """Start a query that calls ``write_batch`` on each micro-batch. An interval of 0 runs batches back to back."""
    job_id = Location(stream_df.sparkSession, run.checkpoint).remember(
        "job_id", lambda: uuid4().hex
    )
    interval = (
        interval_seconds if run.interval_seconds is None else run.interval_seconds
    )
    trigger = (
        {"processingTime": f"{interval} seconds"}
        if run.continuous
        else {"availableNow": True}
    )
    writer = stream_df.writeStream.foreachBatch(
        lambda rows, batch_id: write_batch(Batch(rows, batch_id, job_id))
    )
    return writer.trigger(**trigger).start(
        outputMode=output_mode, checkpointLocation=run.checkpoint
    )


def start_appending(
    stream_df: DataFrame, sink: Sink, run: Run, interval_seconds: float = 0
) -> StreamingQuery:
    """Create ``sink`` if it does not exist and append every row of ``stream_df`` to it exactly once.

    Sinks already skip empty batches, so there is no emptiness check here, which would recompute the batch.
    """

    def write_batch(batch: Batch) -> None:
        if not sink.append(batch.rows, batch.load_id):
            # The batch was already written, but a stateful query must still evaluate it to commit its state.
            batch.rows.write.format("noop").mode("append").save()

    sink.create()
    return start(stream_df, write_batch, run, interval_seconds)


def await_all(*queries: StreamingQuery) -> None:
    """Wait for all queries to terminate. If one fails, stop the others and raise its exception."""
    try:
        while any(query.isActive for query in queries) and not any(
            query.exception() for query in queries
        ):
            time.sleep(POLL_SECONDS)
        failures = [query.exception() for query in queries]
    finally:
        for query in queries:
            query.stop()
    for failure in filter(None, failures):
        raise failure


@contextmanager
def cached(rows: DataFrame) -> Iterator[DataFrame]:
    """Persist a DataFrame for reuse within the context and unpersist it on exit."""
    rows.persist()
    try:
        yield rows
    finally:
        rows.unpersist()
