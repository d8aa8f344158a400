"""Maintenance jobs, applied to temporary copies of the stored tables."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from tickbars.functions.times import in_range
from tickbars.maintenance import candles, trades
from tickbars.operators.messages import MESSAGE_FIELDS
from tickbars.operators.trades import TRADE_KEY
from tickbars.plans import sql_parts as sql
from tickbars.sources.dataset import read_table, open_table
from tickbars.sources.tables import DailyTable, open_candle_table, open_trade_table
from tickbars.workspace import create_temp_dir

BACKFILL_START = datetime(2024, 2, 28, 8, 0, 2)
BACKFILL_END = datetime(2024, 3, 1, 19, 59, 58)


def _copy_candle_table(spark: SparkSession, data_dir: str) -> DailyTable:
    table = open_candle_table(spark, create_temp_dir(spark, "candles"))
    table.append(read_table(spark, data_dir, "stored_candles"))
    return table


def backfill_candles(
    spark: SparkSession,
    data_dir: str,
    start: datetime = BACKFILL_START,
    end: datetime = BACKFILL_END,
) -> DataFrame:
    """Backfill a time range from stored trades and return the candle table; ``backfilled`` flags the new rows."""
    table = _copy_candle_table(spark, data_dir)
    candles.backfill(open_table(spark, data_dir, "stored_trades"), table, start, end)
    is_backfilled = in_range("window_start", *candles.whole_windows(start, end))
    return table.read().drop("processed_at").withColumn("backfilled", is_backfilled)


_BACKFILL_RANGE_SQL = (
    "BETWEEN TIMESTAMP '2024-02-28 08:00:00' AND TIMESTAMP '2024-03-01 19:59:59.999999'"
)
BACKFILL_CANDLES_SQL = f"""
    SELECT * EXCLUDE (processed_at), false AS backfilled FROM stored_candles WHERE window_start NOT {_BACKFILL_RANGE_SQL}
    UNION ALL
    SELECT {sql.window()}, {sql.ohlcv_aggs()}, true FROM {sql.TRADES_WITH_AMOUNTS}
    WHERE trade_time {_BACKFILL_RANGE_SQL} GROUP BY ALL"""


def repair_late_candles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the candles affected by late trades and return them with the number of rows each replaced."""
    trade_table = open_table(spark, data_dir, "stored_trades")
    return candles.repair_late_candles(trade_table, _copy_candle_table(spark, data_dir))


REPAIR_LATE_CANDLES_SQL = f"""
    WITH repaired AS (
        SELECT {sql.window()}, {sql.ohlcv_aggs()},
            count(*) FILTER (processed_at > {sql.floor_time("trade_time", 5)} + INTERVAL 15 SECOND) AS late_trades
        FROM {sql.TRADES_WITH_AMOUNTS} GROUP BY ALL HAVING late_trades > 0
    ), stored AS (SELECT symbol, window_start, count(*) AS copies FROM stored_candles GROUP BY ALL)
    SELECT repaired.*, coalesce(copies, 0) AS replaced_rows
    FROM repaired LEFT JOIN stored USING (symbol, window_start)"""


def dedupe_stored_trades(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate trades into a new table, recording each trade's copy count and whether the copies conflict."""
    table = open_trade_table(
        spark, create_temp_dir(spark, "deduped"), trades.DEDUPED_TRADE
    )
    trades.overwrite_deduplicated(read_table(spark, data_dir, "stored_trades"), table)
    return table.read().select(
        *TRADE_KEY,
        "price",
        "quantity",
        "event_time",
        "trade_time",
        "processed_at",
        "copies",
        "conflicting",
    )


DEDUPE_STORED_TRADES_SQL = """
    SELECT symbol, trade_id, price, quantity, event_time, trade_time, processed_at, count(*) OVER trade AS copies,
        count(DISTINCT (price, quantity, trade_time)) OVER trade > 1 AS conflicting
    FROM stored_trades WINDOW trade AS (PARTITION BY symbol, trade_id)
    QUALIFY row_number() OVER (trade ORDER BY processed_at, trade_time, price, quantity, event_time) = 1"""


def merge_log_into_trades(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the log into the trade table and return all rows, marked ``kept``, ``updated`` or ``inserted``."""
    table = open_trade_table(
        spark, create_temp_dir(spark, "trades"), trades.MERGED_TRADE
    )
    table.append(
        read_table(spark, data_dir, "stored_trades").withColumn("outcome", lit("kept"))
    )
    trades.merge_log(read_table(spark, data_dir, "trade_log"), table)
    return table.read().select(*MESSAGE_FIELDS, "outcome")


MERGE_LOG_INTO_TRADES_SQL = f"""
    WITH {sql.LOG_CTES}, latest AS (
        SELECT * FROM clean_trades QUALIFY row_number() OVER (
            PARTITION BY symbol, trade_id ORDER BY {sql.descending("appended_at, log_partition, log_offset")}) = 1
    )
    SELECT {", ".join(MESSAGE_FIELDS)}, outcome FROM (
        SELECT *, 'kept' AS outcome FROM stored_trades ANTI JOIN latest USING (symbol, trade_id)
        UNION ALL BY NAME SELECT *, 'updated' AS outcome FROM latest SEMI JOIN stored_trades USING (symbol, trade_id)
        UNION ALL BY NAME SELECT *, 'inserted' AS outcome FROM latest ANTI JOIN stored_trades USING (symbol, trade_id)
    )"""


def archive_trades_by_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compact the trade table into a date-partitioned archive and return a manifest computed from it."""
    table = open_trade_table(spark, create_temp_dir(spark, "archive"))
    trades.archive(read_table(spark, data_dir, "stored_trades"), table)
    return trades.build_manifest(table.read())


ARCHIVE_TRADES_BY_DAY_SQL = """
    SELECT trade_time::DATE AS trade_date, symbol, count(*) AS row_count, sum(quantity) AS total_volume,
        min(trade_id) AS min_trade_id, max(trade_id) AS max_trade_id,
        min(trade_time) AS first_trade_time, max(trade_time) AS last_trade_time
    FROM stored_trades GROUP BY ALL"""


def downsample_expired_trades(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply 24-hour retention to the trade table and return the expired trades downsampled to one-minute candles."""
    bar_table = trades.expired_bar_table(spark, create_temp_dir(spark, "expired"))
    trade_table = open_trade_table(spark, create_temp_dir(spark, "trades"))
    trade_table.append(read_table(spark, data_dir, "stored_trades"))
    trades.expire_trades(trade_table, bar_table)
    return trades.expired_candles(bar_table)


EXPIRE_TRADES_TO_BARS_SQL = f"""
    SELECT {sql.window(60)}, {sql.ohlcv_aggs()} FROM {sql.TRADES_WITH_AMOUNTS}
    WHERE trade_time < (SELECT {sql.floor_time("max(trade_time)", 60)} - INTERVAL 24 HOUR FROM stored_trades)
    GROUP BY ALL"""
