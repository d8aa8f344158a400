"""The trade log between the feed and its consumers, backed by a Kafka topic or a Parquet directory.

Both backends stream ``log_partition``, ``log_offset``, ``appended_at`` and ``value``. A new consumer
starts at the ``latest`` or the ``earliest`` message; an existing consumer resumes from its checkpoint.
"""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass, field
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    get,
    lit,
    monotonically_increasing_id,
    spark_partition_id,
    timestamp_millis,
)

from tickbars.functions.times import from_instant, now
from tickbars.schemas import LONG, MESSAGE
from tickbars.sources.location import Location
from tickbars.sources.tables import ParquetTable

START_POSITIONS = ("latest", "earliest")
# monotonically_increasing_id() stores the row index within a partition in the lower 33 bits.
ROW_INDEX_MASK = 2**33 - 1


def _validate_start_position(start: str) -> None:
    if start not in START_POSITIONS:
        raise ValueError(f"start must be one of {START_POSITIONS}, not {start!r}")


class FileLog(ParquetTable):
    """A Parquet-backed log with a single producer. Each batch is published exactly once."""

    def __init__(
        self, spark: SparkSession, path: str, options: Mapping[str, str] | None = None
    ):
        super().__init__(spark, path, MESSAGE)
        self.options = dict(options or {})
        self._next_offsets: dict[int, int] = {}
        self._last_load: str | None = None

    def append(self, rows: DataFrame, load_id: str | None = None) -> bool:
        """Publish each ``value``. Each Spark partition maps to a log partition with contiguous offsets from 0.

        The first append scans the whole log for the highest offsets; later appends scan only the previous load.
        """
        load_id = load_id or uuid4().hex
        if self._last_load or self.folder.listing():
            untracked_df = (
                self.read_load(self._last_load) if self._last_load else self.read()
            )
            self._next_offsets.update(
                untracked_df.groupBy("log_partition")
                .agg(F.max("log_offset") + 1)
                .collect()
            )
        base_offsets = [
            self._next_offsets.get(i, 0)
            for i in range(max(self._next_offsets, default=0) + 1)
        ]
        base_offset = coalesce(get(lit(base_offsets), spark_partition_id()), lit(0))
        metadata_cols = {
            "log_partition": spark_partition_id(),
            "log_offset": base_offset
            + monotonically_increasing_id().bitwiseAND(ROW_INDEX_MASK),
            "appended_at": now(),
        }
        self._last_load = load_id
        return super().append(rows.withColumns(metadata_cols), load_id)

    def read_last(self, seconds: int) -> DataFrame:
        """Read the loads published within ``seconds`` of the latest load, without listing files in older loads."""
        modified_times = self.folder.listing()
        cutoff_ms = max(modified_times.values(), default=0) - seconds * 1000
        return self._scan(
            *[
                self.folder / name
                for name, millis in modified_times.items()
                if millis >= cutoff_ms
            ]
        )

    def subscribe(self, checkpoint: str, start: str = "latest") -> DataFrame:
        """Return a stream for a consumer that tracks its progress in ``checkpoint``. Skipped files are never read."""
        _validate_start_position(start)
        self.folder.make()

        def get_initial_cutoff() -> str:
            return str(
                max(self.folder.listing().values(), default=-1)
                if start == "latest"
                else -1
            )

        cutoff_ms = int(
            Location(self.spark, checkpoint).remember(
                "subscribed_after", get_initial_cutoff
            )
        )
        reader = self.spark.readStream.options(**self.options).schema(self.schema)
        stream_df = reader.parquet(self.folder.path, recursiveFileLookup=True)
        return stream_df.filter(
            col("_metadata.file_modification_time") > timestamp_millis(lit(cutoff_ms))
        )


@dataclass(frozen=True)
class KafkaLog:
    """A Kafka-backed log. ``options`` such as ``maxOffsetsPerTrigger`` or ``minPartitions`` go to Spark's connector.

    Requires the ``spark-sql-kafka-0-10`` package. Spark's Kafka sink provides at-least-once delivery.
    """

    spark: SparkSession
    servers: str
    topic: str
    options: Mapping[str, str] = field(default_factory=dict, repr=False)

    def create(self) -> None:
        """No-op: topics are managed on the broker."""

    def source_options(self, start: str = "latest") -> dict[str, str]:
        _validate_start_position(start)
        subscription = {"subscribe": self.topic, "startingOffsets": start}
        return {"kafka.bootstrap.servers": self.servers, **subscription, **self.options}

    def sink_options(self) -> dict[str, str]:
        return {
            "kafka.bootstrap.servers": self.servers,
            "topic": self.topic,
            **self.options,
        }

    def append(self, rows: DataFrame, load_id: str | None = None) -> bool:
        """Publish each ``value`` without a key to avoid partition skew from high-volume symbols."""
        rows.select("value").write.format("kafka").options(**self.sink_options()).mode(
            "append"
        ).save()
        return True

    def read(self) -> DataFrame:
        """Read all messages retained in the topic."""
        return from_kafka_records(
            self.spark.read.format("kafka")
            .options(**self.source_options("earliest"))
            .load()
        )

    def subscribe(self, checkpoint: str, start: str = "latest") -> DataFrame:
        """Return a stream of the topic. The connector stores the starting offsets in the job's checkpoint itself."""
        return from_kafka_records(
            self.spark.readStream.format("kafka")
            .options(**self.source_options(start))
            .load()
        )


def from_kafka_records(records: DataFrame) -> DataFrame:
    """Map the Kafka connector's columns to the log message schema."""
    return records.select(
        col("partition").cast(LONG).alias("log_partition"),
        col("offset").alias("log_offset"),
        from_instant("timestamp").alias("appended_at"),
        "value",
    )


TradeLog = FileLog | KafkaLog
