"""Replay a recorded log in chunks (deliveries) to test a job's behavior across micro-batches and restarts."""

from __future__ import annotations

import time
from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit

from tickbars.functions.columns import floor_div
from tickbars.functions.times import HOUR, MICROS_PER_SECOND, time_literal, to_micros
from tickbars.sources.location import Location
from tickbars.sources.log import FileLog
from tickbars.workspace import create_temp_dir

# Write enough files for a single delivery to use all cores.
FILES_PER_CORE = 8
MIN_ROWS_PER_FILE = 15_000


class Replay:
    """Stages recorded messages unchanged and publishes them to :attr:`log` one delivery at a time.

    ``delivery_col`` assigns each message a delivery id. Partitioning takes one job and no shuffle;
    publishing a delivery only moves its files.
    """

    def __init__(self, recording: DataFrame, delivery_col: Column):
        spark = recording.sparkSession
        temp_dir = Location(spark, create_temp_dir(spark, "replay"))
        self._held = temp_dir / "held"
        rows_per_file = recording.count() // (
            FILES_PER_CORE * spark.sparkContext.defaultParallelism
        )
        writer = recording.withColumn("delivery", delivery_col).write.partitionBy(
            "delivery"
        )
        writer.option(
            "maxRecordsPerFile", max(rows_per_file, MIN_ROWS_PER_FILE)
        ).parquet(self._held.path)
        self.deliveries = sorted(
            int(name.removeprefix("delivery=")) for name in self._held.listing()
        )
        self.log = FileLog(spark, (temp_dir / "log").make().path)
        self._clock_seconds = int(time.time()) - len(self.deliveries)

    @classmethod
    def split_at(cls, recording: DataFrame, cutoff: datetime) -> Replay:
        """Put messages appended before ``cutoff`` in delivery 0 and the rest in delivery 1."""
        return cls(recording, (col("appended_at") >= time_literal(cutoff)).cast("int"))

    @classmethod
    def hourly(cls, recording: DataFrame) -> Replay:
        """Create one delivery per clock hour that has messages."""
        return cls(
            recording, floor_div(to_micros("appended_at"), HOUR * MICROS_PER_SECOND)
        )

    @classmethod
    def in_parts(cls, recording: DataFrame, num_parts: int) -> Replay:
        """Split the recording into deliveries that cover equal time intervals."""
        min_ts, max_ts = recording.agg(
            to_micros(F.min("appended_at")), to_micros(F.max("appended_at"))
        ).first()
        if min_ts is None:
            return cls(recording, lit(0))
        return cls(
            recording,
            floor_div(
                to_micros("appended_at") - min_ts, (max_ts - min_ts) // num_parts + 1
            ),
        )

    def deliver(self, delivery_id: int) -> None:
        """Publish one delivery. Each gets a later modification time, because the file source reads in that order."""
        self._clock_seconds += 1
        source = self._held / f"delivery={delivery_id}"
        for name in source.listing():
            (source / name).set_modified(self._clock_seconds * 1000)
            (source / name).move_to(self.log.folder / f"{self._clock_seconds}-{name}")

    def as_batches(self, then_empty: bool = False) -> DataFrame:
        """Publish all deliveries and stream each as one micro-batch. ``then_empty`` adds a trailing empty batch."""
        delivery_ids = (
            self.deliveries + [max(self.deliveries, default=0) + 1] * then_empty
        )
        file_counts = {
            i: len((self._held / f"delivery={i}").listing()) for i in delivery_ids
        }
        # The file source reads a fixed number of files per batch, so pad smaller deliveries with empty files.
        files_per_batch = max([1, *file_counts.values()])
        for delivery_id, file_count in file_counts.items():
            for index in range(file_count, files_per_batch):
                (self._held / f"delivery={delivery_id}" / f"empty-{index}").write_text(
                    ""
                )
            self.deliver(delivery_id)
        reader = self.log.spark.readStream.schema(self.log.schema)
        return reader.options(
            maxFilesPerTrigger=files_per_batch, maxCachedFiles=0
        ).parquet(self.log.folder.path)
