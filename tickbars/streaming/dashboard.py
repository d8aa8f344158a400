"""Periodically refresh the dashboard panels from the serving tables."""

import time
from collections.abc import Iterator

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from tickbars.operators import serving
from tickbars.operators.serving import CANDLE_ROWS, REFRESH_SECONDS, TRADE_ROWS
from tickbars.sources.jdbc import JdbcTable
from tickbars.sources.tables import (
    DailyTable,
    ParquetTable,
    PartitionedTable,
    open_single_partition_table,
)


def open_panel_table(spark: SparkSession, path: str) -> PartitionedTable:
    """Open the table that stores the latest snapshot of all panels."""
    return open_single_partition_table(spark, path, serving.SNAPSHOT)


def refresh_panels(
    trades: ParquetTable | JdbcTable,
    candles: ParquetTable | JdbcTable,
    panel_table: PartitionedTable,
    trade_rows: int = TRADE_ROWS,
    candle_rows: int = CANDLE_ROWS,
    interval_seconds: float = REFRESH_SECONDS,
) -> Iterator[DataFrame]:
    """Repeatedly rebuild ``panel_table`` from the latest trades and candles, yielding each snapshot.

    Refreshes start ``interval_seconds`` apart, or back to back if they take longer. The ticker includes price and
    time as both raw values and formatted strings. Each refresh fully replaces the previous snapshot.
    """
    panel_table.create()
    while True:
        next_refresh_at = time.monotonic() + interval_seconds
        latest_dfs = trades.read_newest(trade_rows), candles.read_newest(candle_rows)
        panel_table.replace(
            serving.union_panels(
                serving.dashboard_panels(*latest_dfs, trade_rows, candle_rows)
            ).coalesce(1)
        )
        yield panel_table.read()
        time.sleep(max(0.0, next_refresh_at - time.monotonic()))


def get_latest_prices(symbols: set[str], trades: DailyTable) -> DataFrame:
    """Return the latest trade for each of a few symbols, scanning partitions newest first until all are found."""
    days, lookback = trades.partitions(), 1
    prices = serving.latest_prices(trades.read([]))
    while symbols and days:
        matched_df = serving.held(
            serving.latest_prices(
                trades.read(days[-lookback:]).filter(col("symbol").isin(symbols))
            )
        )
        prices = prices.union(matched_df)
        symbols = symbols - {row.symbol for row in matched_df.collect()}
        days, lookback = days[:-lookback], 2 * lookback
    return prices
