"""Plain Parquet tables with idempotent writes, so retries after a failure neither lose nor duplicate rows.

Each load is written to its own partition, ``load=<id>``. Spark commits a partition directory atomically, so a load is
committed if and only if its directory exists and no transaction log is needed. Parquet readers see only current rows.
"""

from __future__ import annotations

import json
import re
from collections import deque
from collections.abc import Callable, Iterable, Sequence
from datetime import datetime
from typing import Protocol
from uuid import uuid4

from pyspark.sql import Column, DataFrame, DataFrameWriter, SparkSession
from pyspark.sql.functions import col, lit
from pyspark.sql.types import StructType

from tickbars import schemas
from tickbars.functions.times import to_date, in_range
from tickbars.sources.location import Location

PARTITION_COLUMN = "part"
LOAD_COLUMN = "load"
REWRITE_PREFIX = "rewrite-"
# Readers ignore this directory. It retains data replaced by rewrites until it is cleaned up manually.
REPLACED_MARKER = "_replaced"
ROWS_PER_FILE = 5_000_000
MAX_TRACKED_LOADS = 10_000

# (partition value, load id)
LoadKey = tuple[str, str]


class Sink(Protocol):
    """A destination that a streaming job can append to."""

    def create(self) -> None:
        """Create the table if it does not exist."""

    def append(self, rows: DataFrame, load_id: str | None = None) -> bool:
        """Append ``rows`` unless ``load_id`` was already written. Return whether ``rows`` was evaluated."""


class ParquetTable:
    """An append-only Parquet table with one directory per load."""

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: StructType,
        rows_per_file: int = ROWS_PER_FILE,
    ):
        self.spark = spark
        self.folder = Location(spark, path)
        self.schema = schema
        self.rows_per_file = rows_per_file

    def create(self) -> None:
        if self.folder.make().find("*.parquet"):
            raise ValueError(
                f"{self.folder.path} holds loose files, which readers would overlook beside new loads"
            )

    def read(self) -> DataFrame:
        return self._scan(self.folder)

    def read_days(self, days: Iterable[str]) -> DataFrame:
        """Read a superset of the rows for the given dates. With no partitions to prune, this is a full scan."""
        return self.read()

    def read_newest(self, limit: int) -> DataFrame:
        """Read a superset of the latest ``limit`` rows. With no partitions to prune, this is a full scan."""
        return self.read()

    def has_load(self, load_id: str) -> bool:
        return (self.folder / f"{LOAD_COLUMN}={load_id}").exists()

    def read_load(self, load_id: str) -> DataFrame:
        """Read one load, or return an empty DataFrame if it does not exist."""
        return (
            self._scan(self.folder / f"{LOAD_COLUMN}={load_id}")
            if self.has_load(load_id)
            else self._scan()
        )

    def append(self, rows: DataFrame, load_id: str | None = None) -> bool:
        """Append ``rows`` exactly once per ``load_id``. An empty batch writes nothing."""
        load_id = load_id or uuid4().hex
        if self.has_load(load_id):
            return False
        self._write_load(schemas.conform_to_schema(rows, self.schema), load_id)
        return True

    def _scan(self, *locations: Location) -> DataFrame:
        return self.spark.read.schema(self.schema).parquet(
            *[loc.path for loc in locations], recursiveFileLookup=True
        )

    def _writer(self, rows: DataFrame) -> DataFrameWriter:
        return rows.write.option("maxRecordsPerFile", self.rows_per_file)

    def _write_load(self, rows: DataFrame, load_id: str, *partition_cols: str) -> None:
        # Only dynamic partition overwrite commits per directory. The directories are new, so nothing is overwritten.
        writer = self._writer(rows.withColumn(LOAD_COLUMN, lit(load_id))).partitionBy(
            *partition_cols, LOAD_COLUMN
        )
        writer.mode("overwrite").option("partitionOverwriteMode", "dynamic").parquet(
            self.folder.path
        )


class PartitionedTable(ParquetTable):
    """A table laid out as ``part=<value>/load=<id>`` that supports partition rewrites.

    ``partition_expr`` must have low cardinality, such as a date. Any number of jobs may append during a
    rewrite, but there is no locking, so rewrites must not run concurrently.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: StructType,
        partition_expr: Column,
        rows_per_file: int = ROWS_PER_FILE,
    ):
        super().__init__(spark, path, schema, rows_per_file)
        self.partition = partition_expr.cast("string")
        self._own_loads: deque[str] = deque(maxlen=MAX_TRACKED_LOADS)

    def create(self) -> None:
        """Create the table if it does not exist, and complete any rewrite that was interrupted after staging."""
        super().create()
        for manifest_path in self.folder.find(f"{REPLACED_MARKER}/*/pending"):
            self._swap(manifest_path.split("/")[1])

    def partitions(self) -> list[str]:
        """List the partition values in order. Raise on an invalid path instead of treating it as an empty table."""
        if not self.folder.exists():
            raise FileNotFoundError(f"there is no table at {self.folder.path}")
        names = list(self.folder.listing())
        if unexpected := [
            name for name in names if not name.startswith(f"{PARTITION_COLUMN}=")
        ]:
            raise ValueError(
                f"{self.folder.path} should hold only {PARTITION_COLUMN}= folders, but has {unexpected[0]}"
            )
        return [name.removeprefix(f"{PARTITION_COLUMN}=") for name in names]

    def loads(self, part: str = "*", load_id: str = "*") -> list[LoadKey]:
        """List the committed loads that match the given glob patterns."""
        return [
            _parse_load_path(name)
            for name in self.folder.find(_format_load_path(part, load_id))
        ]

    def has_load(self, load_id: str) -> bool:
        return bool(self.loads(load_id=load_id))

    def read_load(self, load_id: str) -> DataFrame:
        return self._scan_loads(self.loads(load_id=load_id))

    def partitions_of(self, rows: DataFrame) -> list[str]:
        """Return the distinct partition values of ``rows``."""
        return [part for (part,) in rows.select(self.partition).distinct().collect()]

    def compacted(self, rows: DataFrame, *sort_cols: str) -> DataFrame:
        """Rebalance and sort ``rows`` to avoid small files. Small partitions use one task; large ones are split."""
        return (
            rows.withColumn(PARTITION_COLUMN, self.partition)
            .hint("rebalance", PARTITION_COLUMN)
            .sortWithinPartitions(PARTITION_COLUMN, *sort_cols)
        )

    def read(self, partitions: Iterable[str] | None = None) -> DataFrame:
        """Read the given partitions, or all partitions by default."""
        existing = self.partitions()
        selected = (
            existing if partitions is None else sorted(set(existing) & set(partitions))
        )
        return self._scan(
            *[self.folder / f"{PARTITION_COLUMN}={part}" for part in selected]
        )

    def append(self, rows: DataFrame, load_id: str | None = None) -> bool:
        """Append ``rows``, skipping partitions that already committed ``load_id``, even if since rewritten."""
        load_id = load_id or uuid4().hex
        pattern = _format_load_path("*", load_id)
        committed = [
            _parse_load_path(name)[0]
            for name in self.folder.find(pattern, f"{REPLACED_MARKER}/*/old/{pattern}")
        ]
        self._write_load(
            self._parted(rows).filter(~col(PARTITION_COLUMN).isin(committed)),
            load_id,
            PARTITION_COLUMN,
        )
        if not committed:
            self._own_loads.append(load_id)
        return True

    def loads_read_by(self, rows: DataFrame) -> set[LoadKey] | None:
        """Return the loads of this table that ``rows`` reads, or None if it does not read from this table."""
        prefix = f"{self.folder.uri}/{PARTITION_COLUMN}="
        files = (file.replace(":///", ":/", 1) for file in rows.inputFiles())
        return {
            _parse_load_path(file) for file in files if file.startswith(prefix)
        } or None

    def replace(
        self,
        rows: DataFrame,
        partitions: Iterable[str] = (),
        loads: Iterable[LoadKey] | None = None,
    ) -> None:
        """Overwrite the partitions present in ``rows``. Any listed ``partitions`` with no new rows are truncated.

        Only ``loads`` (by default, all current loads) are replaced, so concurrent appends are preserved. The
        rows are staged first so that ``create`` can complete an interrupted swap.
        """
        loads = sorted(self.loads() if loads is None else loads)
        load_id = f"{REWRITE_PREFIX}{uuid4().hex}"
        rewrite_dir = self.folder / REPLACED_MARKER / load_id
        self._writer(self._parted(rows)).partitionBy(PARTITION_COLUMN).parquet(
            (rewrite_dir / "new").path
        )
        parts = {
            *partitions,
            *(
                name.removeprefix(f"{PARTITION_COLUMN}=")
                for name in (rewrite_dir / "new").listing()
            ),
        }
        manifest = {
            part: [load for load_part, load in loads if load_part == part]
            for part in sorted(parts)
        }
        rewrite_dir.remember("pending", lambda: json.dumps(manifest))
        self._swap(load_id)
        # Delete the backup if this instance wrote all replaced loads, so repeated rewrites do not fill the disk.
        if set().union(*manifest.values()) <= set(self._own_loads):
            rewrite_dir.remove()
        self._own_loads.append(load_id)

    def rewrite(
        self, partitions: Sequence[str], transform: Callable[[DataFrame], DataFrame]
    ) -> None:
        """Apply ``transform`` to the given partitions and overwrite them with the result."""
        loads = [load for part in partitions for load in self.loads(part)]
        self.replace(transform(self._scan_loads(loads)), partitions, loads)

    def upsert(self, updates: DataFrame, keys: Iterable[str]) -> None:
        """Upsert ``updates`` on ``keys``, replacing all matching rows and rewriting only the affected partitions.

        The keys must determine the partition. ``updates`` is evaluated several times, so materialize or cache it first.
        """
        updates = schemas.conform_to_schema(updates, self.schema)
        if affected_parts := self.partitions_of(updates):
            self.rewrite(
                affected_parts,
                lambda df: df.join(updates, list(keys), "left_anti").unionByName(
                    updates
                ),
            )

    def _scan_loads(self, loads: Iterable[LoadKey]) -> DataFrame:
        return self._scan(*[self.folder / _format_load_path(*load) for load in loads])

    def _parted(self, rows: DataFrame) -> DataFrame:
        return schemas.conform_to_schema(rows, self.schema).withColumn(
            PARTITION_COLUMN, self.partition
        )

    def _swap(self, load_id: str) -> None:
        rewrite_dir = self.folder / REPLACED_MARKER / load_id
        for part, old_loads in json.loads(
            (rewrite_dir / "pending").read_text()
        ).items():
            moves = [
                (self.folder / name, rewrite_dir / "old" / name)
                for name in (_format_load_path(part, old_id) for old_id in old_loads)
            ]
            target = self.folder / _format_load_path(part, load_id)
            for source, destination in [
                *moves,
                (rewrite_dir / "new" / f"{PARTITION_COLUMN}={part}", target),
            ]:
                if source.exists():
                    source.move_to(destination)
            target.make()
        (rewrite_dir / "pending").move_to(rewrite_dir / "done")


def _format_load_path(part: str, load_id: str) -> str:
    return f"{PARTITION_COLUMN}={part}/{LOAD_COLUMN}={load_id}"


def _parse_load_path(path: str) -> LoadKey:
    return re.findall(_format_load_path("([^/]*)", "([^/]*)"), path)[-1]


class DailyTable(PartitionedTable):
    """A table partitioned by the UTC date of its ``time_column``."""

    def __init__(
        self, spark: SparkSession, path: str, schema: StructType, time_column: str
    ):
        super().__init__(spark, path, schema, to_date(time_column))
        self.time_column = time_column

    def days_between(self, start: datetime, end: datetime) -> list[str]:
        """List the date partitions that overlap the time range."""
        return [
            day
            for day in self.partitions()
            if start.date().isoformat() <= day <= end.date().isoformat()
        ]

    def read_days(self, days: Iterable[str]) -> DataFrame:
        return self.read(days)

    def read_newest(self, limit: int) -> DataFrame:
        """Read the latest partitions, doubling the lookback until it covers ``limit`` rows or the whole table."""
        days, lookback = self.partitions(), 1
        while (
            lookback < len(days)
            and self.read(days[-lookback:]).limit(limit).count() < limit
        ):
            lookback *= 2
        return self.read(days[-lookback:])

    def replace_between(self, rows: DataFrame, start: datetime, end: datetime) -> None:
        """Overwrite the time range from ``start`` (inclusive) to ``end`` (exclusive) with ``rows``."""
        rows, out_of_range = schemas.conform_to_schema(rows, self.schema), ~in_range(
            self.time_column, start, end
        )
        self.rewrite(
            self.days_between(start, end),
            lambda df: df.filter(out_of_range).unionByName(rows),
        )


def open_trade_table(
    spark: SparkSession, path: str, schema: StructType = schemas.TRADE
) -> DailyTable:
    return DailyTable(spark, path, schema, "trade_time")


def open_candle_table(
    spark: SparkSession, path: str, schema: StructType = schemas.CANDLE
) -> DailyTable:
    """Open a date-partitioned table of candles or other bars."""
    return DailyTable(spark, path, schema, "window_start")


def open_single_partition_table(
    spark: SparkSession, path: str, schema: StructType
) -> PartitionedTable:
    """Open a single-partition table, which is fully rewritten on every update."""
    return PartitionedTable(spark, path, schema, lit("all"))
