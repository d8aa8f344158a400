"""Dashboard queries over the stored trade and candle tables."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit
from pyspark.sql.types import IntegerType

from tickbars.functions.times import to_date
from tickbars.operators import serving
from tickbars.operators.history import OHLC_COLUMNS
from tickbars.plans import sql_parts as sql
from tickbars.schemas import build_schema
from tickbars.sources.dataset import read_table
from tickbars.sources.tables import ParquetTable, open_candle_table, open_trade_table
from tickbars.streaming import dashboard
from tickbars.workspace import create_temp_dir

_TRADE_ORDER = f"trade_time DESC, trade_id DESC, symbol, {sql.descending('price, quantity, processed_at')}"
_CANDLE_ORDER = f"window_start DESC, symbol, {sql.descending(f'window_end, {sql.OHLCV}, processed_at')}"
_TICKER_TEXT_COLUMNS = r"""
    coalesce(format('{:,.2f}', price::VARCHAR::DOUBLE), 'No Data') AS price_text,
    coalesce(replace(strftime(trade_time, '%Y-%m-%d %H:%M:%S.%f'), '.000000', ''), 'No Data') AS time_text"""


def served_trades(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all stored trades with the six columns shown on the dashboard."""
    return read_table(spark, data_dir, "stored_trades").select(
        *serving.SERVED_TRADE_COLUMNS
    )


SERVED_TRADES_SQL = "SELECT trade_id, symbol, price, quantity, trade_time, processed_at FROM stored_trades"


def served_candles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the stored candles into a candle table and read it back in full, as a dashboard would."""
    table = open_candle_table(spark, create_temp_dir(spark, "candles"))
    table.append(read_table(spark, data_dir, "stored_candles"))
    return table.read()


SERVED_CANDLES_SQL = "SELECT * FROM stored_candles"


def latest_trades(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest 50 trades across all symbols."""
    return serving.latest_trades(read_table(spark, data_dir, "stored_trades"))


LATEST_TRADES_SQL = f"""
    SELECT trade_id, symbol, price, quantity, trade_time, processed_at,
        row_number() OVER (ORDER BY {_TRADE_ORDER})::INTEGER AS row_no
    FROM stored_trades QUALIFY row_no <= 50"""


def latest_candles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest 100 candles across all symbols."""
    return serving.latest_candles(read_table(spark, data_dir, "stored_candles"))


LATEST_CANDLES_SQL = f"""
    SELECT *, row_number() OVER (ORDER BY {_CANDLE_ORDER})::INTEGER AS row_no
    FROM stored_candles QUALIFY row_no <= 100"""


def latest_price(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ID, price and time of the latest trade for each symbol."""
    return serving.latest_prices(read_table(spark, data_dir, "stored_trades"))


LATEST_PRICE_SQL = f"""
    SELECT symbol, trade_id, price AS latest_price, trade_time AS latest_trade_time FROM stored_trades
    QUALIFY row_number() OVER (PARTITION BY symbol ORDER BY {_TRADE_ORDER}) = 1"""


def headline_ticker(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row with the latest trade's price, time and display strings ('No Data' if the table is empty)."""
    return serving.ticker(read_table(spark, data_dir, "stored_trades"))


HEADLINE_TICKER_SQL = f"""
    SELECT symbol, price, trade_time, {_TICKER_TEXT_COLUMNS}
    FROM (SELECT any_value(COLUMNS(*)) FROM ({LATEST_TRADES_SQL}) WHERE row_no = 1)"""


def _read_chart_series(
    spark: SparkSession, data_dir: str, *value_columns: str
) -> DataFrame:
    series_df = serving.chart_series(read_table(spark, data_dir, "stored_candles"))
    return series_df.select("point_no", "window_start", "symbol", *value_columns)


_POINT_NO = "row_number() OVER (ORDER BY row_no DESC)::INTEGER"
_POINT_COLUMNS = f"{_POINT_NO} AS point_no, window_start, symbol"


def candlestick_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the OHLC prices of the latest 100 candles, oldest first."""
    return _read_chart_series(spark, data_dir, *OHLC_COLUMNS)


CANDLESTICK_SERIES_SQL = f"SELECT {_POINT_COLUMNS}, open_price, high_price, low_price, close_price FROM ({LATEST_CANDLES_SQL})"


def volume_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the volumes of the latest 100 candles, oldest first."""
    return _read_chart_series(spark, data_dir, "total_volume")


VOLUME_SERIES_SQL = f"SELECT {_POINT_COLUMNS}, total_volume FROM ({LATEST_CANDLES_SQL})"


def trade_count_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the trade counts of the latest 100 candles, oldest first."""
    return _read_chart_series(spark, data_dir, "trade_count")


TRADE_COUNT_SERIES_SQL = (
    f"SELECT {_POINT_COLUMNS}, trade_count FROM ({LATEST_CANDLES_SQL})"
)


def market_snapshot(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all panels for one dashboard refresh and register each as a ``dashboard_<panel>`` view."""
    panels = serving.dashboard_panels(
        read_table(spark, data_dir, "stored_trades"),
        read_table(spark, data_dir, "stored_candles"),
    )
    serving.register_panels(panels)
    return serving.union_panels(
        panels | {"ticker": panels["ticker"].drop("price", "trade_time")}
    )


MARKET_SNAPSHOT_SQL = f"""
    SELECT {", ".join(serving.SNAPSHOT.names)} FROM (
        SELECT 'trades' AS panel, * FROM ({LATEST_TRADES_SQL})
        UNION ALL BY NAME SELECT 'candles' AS panel, * FROM ({LATEST_CANDLES_SQL})
        UNION ALL BY NAME
        SELECT 'chart' AS panel, {_POINT_NO} AS row_no, symbol, window_start, {sql.OHLCV} FROM ({LATEST_CANDLES_SQL})
        UNION ALL BY NAME SELECT 'ticker' AS panel, 1 AS row_no, * EXCLUDE (price, trade_time)
        FROM ({HEADLINE_TICKER_SQL})
    )"""


def refresh_dashboard_panels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the panels published by one running job as both tables, initially empty, are loaded day by day."""
    table_sources = [
        (
            open_trade_table(spark, create_temp_dir(spark, "trades")),
            read_table(spark, data_dir, "stored_trades"),
        ),
        (
            open_candle_table(spark, create_temp_dir(spark, "candles")),
            read_table(spark, data_dir, "stored_candles"),
        ),
    ]
    processed_date = to_date("processed_at")
    days = sorted(
        {
            day
            for _, df in table_sources
            for (day,) in df.select(processed_date).distinct().collect()
        }
    )
    history_schema = build_schema(
        build_schema(refresh_no=IntegerType()), serving.SNAPSHOT
    )
    history_table = ParquetTable(
        spark, create_temp_dir(spark, "history"), history_schema
    )
    panel_table = dashboard.open_panel_table(spark, create_temp_dir(spark, "panels"))
    job = dashboard.refresh_panels(
        *[table for table, _ in table_sources], panel_table, interval_seconds=0
    )
    history_table.append(next(job).withColumn("refresh_no", lit(0)))
    for refresh_no, day in enumerate(days, start=1):
        for table, df in table_sources:
            table.append(df.filter(processed_date == day))
        history_table.append(next(job).withColumn("refresh_no", lit(refresh_no)))
    return history_table.read().drop("price_text", "time_text")


def _latest_per_refresh_sql(table: str, columns: str, order: str, limit: int) -> str:
    return f"""
        SELECT refresh_no, row_number() OVER (PARTITION BY refresh_no ORDER BY {order})::INTEGER AS row_no, {columns}
        FROM refreshes JOIN {table} ON processed_at::DATE <= day QUALIFY row_no <= {limit}"""


REFRESH_DASHBOARD_PANELS_SQL = f"""
    WITH refreshes AS (
        SELECT (row_number() OVER (ORDER BY day NULLS FIRST) - 1)::INTEGER AS refresh_no, day FROM (
            SELECT processed_at::DATE AS day FROM stored_trades
            UNION SELECT processed_at::DATE FROM stored_candles UNION SELECT NULL)
    ), trades AS ({_latest_per_refresh_sql("stored_trades", ", ".join(serving.SERVED_TRADE_COLUMNS), _TRADE_ORDER, 50)}),
    candles AS ({_latest_per_refresh_sql("stored_candles", "stored_candles.*", _CANDLE_ORDER, 100)})
    SELECT refresh_no, {", ".join(serving.SNAPSHOT.names[:-2])} FROM (
        SELECT 'trades' AS panel, * FROM trades
        UNION ALL BY NAME SELECT 'candles' AS panel, * FROM candles
        UNION ALL BY NAME SELECT 'chart' AS panel, refresh_no, symbol, window_start, {sql.OHLCV},
            row_number() OVER (PARTITION BY refresh_no ORDER BY candles.row_no DESC)::INTEGER AS row_no
        FROM candles
        UNION ALL BY NAME SELECT 'ticker' AS panel, refresh_no, 1 AS row_no, symbol, price, trade_time
        FROM refreshes LEFT JOIN (SELECT * FROM trades WHERE row_no = 1) USING (refresh_no)
    )"""


def latest_trades_per_symbol(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest 50 trades for each symbol."""
    latest_df = serving.latest_trades(
        read_table(spark, data_dir, "stored_trades"), per_symbol=True
    )
    return latest_df.select(
        "symbol",
        "row_no",
        "trade_id",
        "price",
        "quantity",
        "trade_time",
        "processed_at",
    )


LATEST_TRADES_PER_SYMBOL_SQL = f"""
    SELECT symbol, row_number() OVER (PARTITION BY symbol ORDER BY {_TRADE_ORDER})::INTEGER AS row_no,
        trade_id, price, quantity, trade_time, processed_at
    FROM stored_trades QUALIFY row_no <= 50"""


def chart_series_per_symbol(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest 100 candles for each symbol, oldest first."""
    return serving.chart_series(
        read_table(spark, data_dir, "stored_candles"), per_symbol=True
    )


CHART_SERIES_PER_SYMBOL_SQL = f"""
    WITH newest AS (
        SELECT *, row_number() OVER (PARTITION BY symbol ORDER BY window_start DESC, {sql.descending(sql.OHLCV)}) AS age
        FROM stored_candles QUALIFY age <= 100
    )
    SELECT symbol, row_number() OVER (PARTITION BY symbol ORDER BY age DESC)::INTEGER AS point_no,
        window_start, {sql.OHLCV}
    FROM newest"""


def ticker_per_symbol(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the formatted latest price and time for each symbol, with 'No Data' for markets without trades."""
    return serving.ticker_per_symbol(
        read_table(spark, data_dir, "stored_trades"),
        read_table(spark, data_dir, "markets"),
    )


TICKER_PER_SYMBOL_SQL = f"""
    SELECT symbol, price AS latest_price, trade_time AS latest_trade_time, {_TICKER_TEXT_COLUMNS}
    FROM markets FULL JOIN ({LATEST_PRICE_SQL}) latest(symbol, trade_id, price, trade_time) USING (symbol)"""
