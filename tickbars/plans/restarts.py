"""Recovery scenarios that simulate restarts, crashes and late subscriptions by replaying a recorded log."""

from dataclasses import dataclass
from datetime import datetime

from pyspark.errors import StreamingQueryException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import count, lit
from pyspark.sql.types import IntegerType

from tickbars.plans import sql_parts as sql
from tickbars.schemas import (
    CANDLE,
    LOG_POSITION,
    MESSAGE,
    TRADE_WITH_LOG_POSITION,
    build_schema,
)
from tickbars.sources.dataset import read_table
from tickbars.sources.replay import Replay
from tickbars.sources.tables import (
    ParquetTable,
    Sink,
    open_candle_table,
    open_trade_table,
)
from tickbars.streaming.candles import start_candle_job
from tickbars.streaming.clean import start_clean_job
from tickbars.streaming.runner import await_all, create_temp_run
from tickbars.workspace import create_temp_dir

RESTART_AT = datetime(2024, 3, 2, 0, 0, 2)
SUBSCRIBE_AT = datetime(2024, 3, 1, 20)


class PlannedCrash(RuntimeError):
    """Injected failure raised after a batch is written but before it is committed."""


@dataclass
class CrashAfterWriteSink:
    """A sink that writes a batch and then fails, simulating the worst case for recovery."""

    table: Sink
    crashed: bool = False

    def create(self) -> None:
        self.table.create()

    def append(self, df: DataFrame, load_id: str | None = None) -> bool:
        self.table.append(df, load_id)
        self.crashed = True
        raise PlannedCrash(f"after load {load_id}")


@dataclass
class _RunTaggingSink:
    """A sink that tags each row with the number of the run that wrote it."""

    table: Sink
    run_no: int

    def create(self) -> None:
        self.table.create()

    def append(self, df: DataFrame, load_id: str | None = None) -> bool:
        return self.table.append(df.withColumn("run_no", lit(self.run_no)), load_id)


def resume_clean_job(
    spark: SparkSession, data_dir: str, restart_at: datetime = RESTART_AT
) -> DataFrame:
    """Stop the clean job, crash it after a write and restart it twice. Each trade is still stored exactly once."""
    replay = Replay.split_at(read_table(spark, data_dir, "trade_log"), restart_at)
    run = create_temp_run(spark)
    table = open_trade_table(
        spark, create_temp_dir(spark, "trades"), TRADE_WITH_LOG_POSITION
    )
    messages = replay.log.subscribe(run.checkpoint, "earliest")
    crashing_sink = CrashAfterWriteSink(table)
    replay.deliver(0)
    await_all(start_clean_job(messages, table, run))
    replay.deliver(1)
    try:
        await_all(start_clean_job(messages, crashing_sink, run))
    except StreamingQueryException:
        if not crashing_sink.crashed:
            raise
    for _ in range(2):
        await_all(start_clean_job(messages, table, run))
    return table.read().drop("event_time", "processed_at")


RESUME_CLEAN_JOB_SQL = f"""
    WITH {sql.LOG_CTES}
    SELECT log_partition, log_offset, trade_id, symbol, price, quantity, event_time_ms, trade_time_ms, trade_time
    FROM clean_trades"""


def resume_candle_job(
    spark: SparkSession, data_dir: str, restart_at: datetime = RESTART_AT
) -> DataFrame:
    """Stop the candle job with open windows and resume it; ``run_no`` is the run that emitted each candle.

    The third run receives no new messages, so it writes no rows.
    """
    replay = Replay.split_at(read_table(spark, data_dir, "trade_log"), restart_at)
    run = create_temp_run(spark)
    table = open_candle_table(
        spark,
        create_temp_dir(spark, "candles"),
        build_schema(CANDLE, run_no=IntegerType()),
    )
    messages = replay.log.subscribe(run.checkpoint, "earliest")
    for batch_index in range(3):
        replay.deliver(batch_index)
        await_all(
            start_candle_job(messages, _RunTaggingSink(table, batch_index + 1), run)
        )
    return table.read().drop("processed_at")


RESUME_CANDLE_JOB_SQL = f"""
    WITH {sql.LOG_CTES}, marked AS (
        SELECT *, max(trade_time) FILTER (appended_at < '{RESTART_AT}') OVER () - INTERVAL 10 SECOND AS first_mark
        FROM candle_trades
    )
    SELECT {sql.window()}, {sql.ohlcv_aggs()}, if(window_end <= max(first_mark), 1, 2) AS run_no FROM marked
    WHERE appended_at < '{RESTART_AT}' OR first_mark IS NULL OR window_end > first_mark {sql.GROUP_BY_FINAL_WINDOWS}"""


def stream_from_latest(
    spark: SparkSession, data_dir: str, subscribe_at: datetime = SUBSCRIBE_AT
) -> DataFrame:
    """Subscribe at the latest offsets, restart after the remaining messages arrive, and summarize those consumed."""
    replay = Replay.split_at(read_table(spark, data_dir, "trade_log"), subscribe_at)
    run = create_temp_run(spark)
    trade_table = open_trade_table(
        spark, create_temp_dir(spark, "trades"), TRADE_WITH_LOG_POSITION
    )
    reject_table = ParquetTable(spark, create_temp_dir(spark, "rejects"), MESSAGE)
    for batch_index in range(2):
        replay.deliver(batch_index)
        await_all(
            start_clean_job(
                replay.log.subscribe(run.checkpoint), trade_table, run, reject_table
            )
        )
    consumed_df = trade_table.read().unionByName(
        reject_table.read().select(LOG_POSITION.names), allowMissingColumns=True
    )
    return consumed_df.groupBy("log_partition").agg(
        F.min("log_offset").alias("first_offset"),
        F.max("log_offset").alias("last_offset"),
        count("*").alias("message_count"),
        count("trade_id").alias("trade_count"),
        F.min("trade_time").alias("oldest_trade_time"),
    )


STREAM_FROM_LATEST_SQL = f"""
    WITH {sql.LOG_CTES}
    SELECT log_partition, min(log_offset) AS first_offset, max(log_offset) AS last_offset, count(*) AS message_count,
        count(trade_id) AS trade_count, min(trade_time) AS oldest_trade_time
    FROM trade_log LEFT JOIN clean_trades USING (log_partition, log_offset, appended_at)
    WHERE appended_at >= '{SUBSCRIBE_AT}' GROUP BY log_partition"""
