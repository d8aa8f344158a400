"""Forming (in-progress) candles, which can be read before their window closes and updated by any late trade."""

from collections import Counter
from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import translate
from pyspark.sql.streaming import StreamingQuery

from tickbars.functions.times import hour_label, now
from tickbars.operators.candles import (
    CANDLE_SECONDS,
    finalize_candles,
    merge_candle_aggs,
    partial_candles,
)
from tickbars.operators.trades import FULL_TRADE_ORDER, candle_trades
from tickbars.schemas import PARTIAL_CANDLE, TIMESTAMP, WINDOW, build_schema
from tickbars.sources.tables import PartitionedTable
from tickbars.streaming.candles import TRIGGER_SECONDS
from tickbars.streaming.runner import Batch, Run, start

CANDLE_DELTA = build_schema(PARTIAL_CANDLE, processed_at=TIMESTAMP)
# Every N batches, compact the hourly partitions that have at least N loads and no writes since the last check.
COMPACTION_BATCHES = 24


def open_forming_candle_table(spark: SparkSession, path: str) -> PartitionedTable:
    """Open the table of per-batch candle deltas, partitioned by hour. Read it with :func:`read_forming_candles`."""
    return PartitionedTable(
        spark, path, CANDLE_DELTA, translate(hour_label("window_start"), " ", "T")
    )


def _merged(deltas: DataFrame) -> DataFrame:
    return deltas.groupBy(WINDOW.names).agg(
        *merge_candle_aggs(), F.max("processed_at").alias("processed_at")
    )


def read_forming_candles(
    table: PartitionedTable, hours: Iterable[str] | None = None
) -> DataFrame:
    """Return the current candle per symbol and window, optionally limited to ``hours`` such as ``2024-03-01T19``."""
    return finalize_candles(_merged(table.read(hours)), "processed_at")


def start_forming_candle_job(
    messages: DataFrame,
    table: PartitionedTable,
    run: Run,
    seconds: int = CANDLE_SECONDS,
    compaction_batches: int = COMPACTION_BATCHES,
) -> StreamingQuery:
    """Upsert each batch into a table from :func:`open_forming_candle_table` by appending one delta per changed candle.

    Deltas are merged on read and compacted once their hourly partition is idle. The table is the only state,
    so arbitrarily late trades still update their candles and the job's memory usage does not grow.
    """
    prev_load_counts: Counter[str] = Counter()

    def compact_idle_partitions() -> None:
        nonlocal prev_load_counts
        load_counts = Counter(hour for hour, _ in table.loads())
        if idle_hours := [
            hour
            for hour, count in load_counts.items()
            if compaction_batches <= count == prev_load_counts[hour]
        ]:
            table.rewrite(idle_hours, lambda deltas: table.compacted(_merged(deltas)))
        prev_load_counts = load_counts

    def write_batch(batch: Batch) -> None:
        # A batch that may still be retried must remain a separate load, so do not compact it.
        if batch.number % compaction_batches == 0 and not table.has_load(batch.load_id):
            compact_idle_partitions()
        table.append(
            partial_candles(batch.rows, seconds).withColumn("processed_at", now()),
            batch.load_id,
        )

    table.create()
    return start(
        candle_trades(messages).select("symbol", *FULL_TRADE_ORDER),
        write_batch,
        run,
        TRIGGER_SECONDS,
    )
