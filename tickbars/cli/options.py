"""CLI option definitions and the context that resolves their values to logs and tables."""

import argparse
import json
import signal
from dataclasses import dataclass
from datetime import UTC, datetime
from functools import cached_property
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from tickbars.session import build_session
from tickbars.sources import feed
from tickbars.sources.catalog import CatalogTable
from tickbars.sources.jdbc import Database, JdbcTable
from tickbars.sources.location import Location
from tickbars.sources.log import START_POSITIONS, FileLog, KafkaLog, TradeLog
from tickbars.sources.tables import DailyTable, ParquetTable
from tickbars.streaming.runner import Run

FEED_READERS = {"text": feed.text_frames, "parquet": feed.parquet_frames}


def utc_time(text: str) -> datetime:
    """Parse an ISO timestamp into a naive UTC datetime, assuming UTC if it has no offset."""
    timestamp = datetime.fromisoformat(text)
    return (
        timestamp.astimezone(UTC).replace(tzinfo=None)
        if timestamp.tzinfo
        else timestamp
    )


def key_value(text: str) -> tuple[str, str]:
    key, value = text.split("=", 1)
    return key, value


def positive(text: str) -> int:
    if int(text) <= 0:
        raise ValueError(text)
    return int(text)


_TABLE = "a folder, jdbc:NAME or catalog:DATABASE.NAME"
_DEFAULT = "(default %(default)s)"

OPTIONS = {
    "feed": {"help": "folder in which raw frames land"},
    "feed_format": {
        "choices": list(FEED_READERS),
        "help": f"how frames are landed {_DEFAULT}",
    },
    "log": {"help": "trade log: a folder or kafka://SERVERS/TOPIC"},
    "trades": {"help": f"trade table: {_TABLE}"},
    "candles": {"help": f"candle table: {_TABLE}"},
    "bars": {"help": f"bar table: {_TABLE}"},
    "output": {"help": "folder for the result"},
    "quarantine": {"help": "folder for the rows that are set aside"},
    "audit": {"help": "folder for a record of every batch"},
    "seconds": {"type": positive, "help": f"window width {_DEFAULT}"},
    "slide": {
        "type": positive,
        "help": f"seconds from one window to the next {_DEFAULT}",
    },
    "delay": {"type": int, "help": f"seconds to wait for late trades {_DEFAULT}"},
    "start": {"type": utc_time, "help": "start of the range, in UTC"},
    "end": {"type": utc_time, "help": "end of the range, excluded"},
    "since": {
        "type": utc_time,
        "help": "look only for late trades that were stored from this time on",
    },
    "run_time": {
        "type": utc_time,
        "help": "processing time of the new candles, in place of the current time",
    },
    "every": {
        "type": float,
        "help": f"seconds from one refresh to the next {_DEFAULT}",
    },
    "times": {"type": positive, "help": "stop after so many refreshes"},
    "salts": {
        "type": positive,
        "help": f"keys over which copies of one trade are spread {_DEFAULT}",
    },
    "lookbacks": {
        "type": positive,
        "nargs": "+",
        "help": f"candles that a close must break out of {_DEFAULT}",
    },
    "fee": {
        "type": float,
        "help": f"fraction of equity that an order costs {_DEFAULT}",
    },
    "keep_hours": {
        "type": positive,
        "help": f"how much trade history to keep {_DEFAULT}",
    },
    "trade_rows": {"type": positive, "help": f"newest trades to show {_DEFAULT}"},
    "candle_rows": {"type": positive, "help": f"newest candles to show {_DEFAULT}"},
    "database": {"help": "name of the catalog database"},
    "location": {"help": "folder of the catalog database"},
    "name": {"help": "a name from list-queries"},
    "data": {"help": "folder of a recorded data set"},
}
SHARED_OPTIONS = {
    "jdbc_config": {
        "type": Path,
        "metavar": "FILE",
        "help": "JSON with url, user and password for jdbc: tables",
    },
    "log_option": {
        "type": key_value,
        "action": "append",
        "metavar": "KEY=VALUE",
        "help": "for the log's connector",
    },
}
STREAM_OPTIONS = {
    "checkpoint": {
        "required": True,
        "help": "shared folder for read positions and state",
    },
    "once": {"action": "store_true", "help": "process what is there and stop"},
    "interval": {
        "type": float,
        "help": "seconds between batches, in place of the job's own pace",
    },
    "start_at": {
        "choices": START_POSITIONS,
        "default": "latest",
        "help": f"where a new consumer starts {_DEFAULT}",
    },
}


@dataclass
class Context:
    """The Spark session and options shared by all commands in a group."""

    shared: argparse.Namespace

    @cached_property
    def spark(self) -> SparkSession:
        spark = build_session(f"tickbars {self.shared.command.__name__}")
        # PySpark's SIGINT handler calls into the JVM, which fails if the signal arrives during another JVM call.
        signal.signal(signal.SIGINT, signal.default_int_handler)
        return spark

    @property
    def run(self) -> Run:
        return Run(self.shared.checkpoint, not self.shared.once, self.shared.interval)

    def frames(self, path: str, feed_format: str) -> DataFrame:
        return FEED_READERS[feed_format](self.spark, path)

    def log(self, uri: str) -> TradeLog:
        """Open the trade log at a directory path or ``kafka://SERVERS/TOPIC``."""
        options = dict(self.shared.log_option or ())
        if uri.startswith("kafka://"):
            servers, _, topic = uri.removeprefix("kafka://").partition("/")
            return KafkaLog(self.spark, servers, topic, options)
        return FileLog(self.spark, uri, options)

    def messages(self, uri: str) -> DataFrame:
        return self.log(uri).subscribe(self.shared.checkpoint, self.shared.start_at)

    def table(self, uri: str, schema: StructType) -> ParquetTable | JdbcTable:
        """Open the table at ``uri``. New directories are partitioned by date; unpartitioned Parquet is read-only."""
        scheme, _, name = uri.partition(":")
        time_column = "window_start" if "window_start" in schema.names else "trade_time"
        if scheme == "jdbc":
            return JdbcTable(self.spark, self._database(), name, schema, time_column)
        if scheme == "catalog":
            database, _, name = name.partition(".")
            location = self.spark.catalog.getDatabase(database).locationUri
            return CatalogTable(self.spark, database, location, name, schema)
        if any(
            filename.endswith(".parquet")
            for filename in Location(self.spark, uri).listing()
        ):
            return ParquetTable(self.spark, uri, schema)
        return DailyTable(self.spark, uri, schema, time_column)

    def daily(self, uri: str, schema: StructType) -> DailyTable:
        """Open a table whose date partitions can be read and overwritten individually."""
        table = self.table(uri, schema)
        if not isinstance(table, DailyTable):
            raise SystemExit(
                f"this command needs a folder partitioned by date, which {uri} is not"
            )
        return table

    def rewritable(self, uri: str, schema: StructType) -> DailyTable | JdbcTable:
        """Open a table that supports replacing rows."""
        return (
            self.table(uri, schema)
            if uri.startswith("jdbc:")
            else self.daily(uri, schema)
        )

    def _database(self) -> Database:
        if self.shared.jdbc_config is None:
            raise SystemExit("a jdbc: table needs --jdbc-config")
        properties = json.loads(self.shared.jdbc_config.read_text())
        return Database(properties.pop("url"), properties)
