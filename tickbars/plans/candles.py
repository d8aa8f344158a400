"""Batch candle queries over stored trades, the trade log or finer-grained candles."""

from pyspark.sql import DataFrame, SparkSession

from tickbars.maintenance.candles import rollup_table, write_rollups
from tickbars.operators import candles
from tickbars.operators.history import get_complete_candles, fill_gaps
from tickbars.operators.trades import candle_trades, filter_non_null_amounts
from tickbars.plans import sql_parts as sql
from tickbars.sources.dataset import read_table
from tickbars.workspace import create_temp_dir


def ohlcv_candles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate stored trades into 5-second OHLCV candles per symbol."""
    return candles.ohlcv_candles(
        filter_non_null_amounts(read_table(spark, data_dir, "stored_trades"))
    )


OHLCV_CANDLES_SQL = f"SELECT {sql.window()}, {sql.ohlcv_aggs()} FROM {sql.TRADES_WITH_AMOUNTS} GROUP BY ALL"


def avg_price_bars(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate stored trades into 5-second average-price bars per symbol."""
    return candles.avg_price_bars(
        filter_non_null_amounts(read_table(spark, data_dir, "stored_trades"))
    )


AVG_PRICE_BARS_SQL = f"SELECT {sql.window()}, {sql.PRICE_BAR_AGGS} FROM {sql.TRADES_WITH_AMOUNTS} GROUP BY ALL"


def sliding_candles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute candles over a one-minute window that slides every 5 seconds."""
    return candles.sliding_candles(
        filter_non_null_amounts(read_table(spark, data_dir, "stored_trades"))
    )


SLIDING_CANDLES_SQL = f"{sql.select_sliding_candles(sql.TRADES_WITH_AMOUNTS)} GROUP BY window_start, symbol"


def arrival_order_candles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute candles from the log with open and close in arrival order, flagging where trade order would differ."""
    return candles.arrival_order_candles(
        candle_trades(read_table(spark, data_dir, "trade_log"))
    )


ARRIVAL_ORDER_CANDLES_SQL = f"""
    WITH {sql.LOG_CTES}
    SELECT {sql.window()}, {sql.ohlcv_aggs(order="appended_at, log_partition, log_offset")},
        open_price <> first(price ORDER BY {sql.TRADE_ORDER})
            OR close_price <> last(price ORDER BY {sql.TRADE_ORDER}) AS order_matters
    FROM candle_trades GROUP BY window_start, window_end, symbol"""


def candle_rollups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Roll up stored candles to 1-minute, 5-minute, hourly and daily intervals, partitioned by interval width."""
    table = rollup_table(spark, create_temp_dir(spark, "rollups"))
    write_rollups(read_table(spark, data_dir, "stored_candles"), table)
    return table.read()


CANDLE_ROLLUPS_SQL = f"""
    WITH widened AS (SELECT *, unnest([60, 300, 3600, 86400]) AS width_seconds FROM {sql.COMPLETE_CANDLES}),
    placed AS (SELECT *, {sql.floor_time("window_start", "width_seconds")} AS wide_start FROM widened)
    SELECT width_seconds, wide_start AS window_start, wide_start + to_seconds(width_seconds) AS window_end, symbol,
        arg_min(open_price, window_start) AS open_price, max(high_price) AS high_price, min(low_price) AS low_price,
        arg_max(close_price, window_start) AS close_price, sum(total_volume) AS total_volume,
        sum(trade_count)::BIGINT AS trade_count, count(*) AS candle_count
    FROM placed GROUP BY width_seconds, wide_start, symbol"""


def gap_filled_candles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return stored candles as regular 5-second series, forward-filling the close across gaps of up to 5 minutes."""
    return fill_gaps(
        get_complete_candles(read_table(spark, data_dir, "stored_candles"))
    )


GAP_FILLED_CANDLES_SQL = f"""
    WITH kept AS (SELECT *, lead(window_start) OVER ({sql.CANDLE_WINDOW_SPEC}) AS next_start FROM {sql.COMPLETE_CANDLES})
    SELECT symbol, window_start, {sql.OHLCV}, false AS is_filled FROM kept
    UNION ALL
    SELECT symbol, unnest(range(window_start + INTERVAL 5 SECOND, next_start, INTERVAL 5 SECOND)),
        close_price, close_price, close_price, close_price, 0, 0, true
    FROM kept WHERE next_start <= window_start + INTERVAL 5 MINUTE"""
