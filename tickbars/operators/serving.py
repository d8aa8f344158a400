"""Dashboard serving queries: latest trades and candles, chart series and the ticker.

Every sort breaks ties deterministically, so a refresh over unchanged tables returns the same rows. Spark
takes the top N rows of each input partition before the shuffle, for both global and per-symbol limits.
"""

from collections.abc import Mapping, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import asc, col, desc, desc_nulls_last, first, lit
from pyspark.sql.types import IntegerType

from tickbars.functions.display import price_text, time_text
from tickbars.operators.trades import last_trade
from tickbars.schemas import AMOUNT, CANDLE, LONG, OHLCV, TEXT, TIMESTAMP, build_schema

TRADE_ROWS = 50
CANDLE_ROWS = 100
REFRESH_SECONDS = 2

SERVED_TRADE_COLUMNS = (
    "trade_id",
    "symbol",
    "price",
    "quantity",
    "trade_time",
    "processed_at",
)
CHART_POINT_COLUMNS = ("symbol", "window_start", *OHLCV.names)
SNAPSHOT = build_schema(
    build_schema(
        panel=TEXT,
        row_no=IntegerType(),
        symbol=TEXT,
        trade_id=LONG,
        price=AMOUNT,
        quantity=AMOUNT,
    ),
    build_schema(trade_time=TIMESTAMP, window_start=TIMESTAMP, window_end=TIMESTAMP),
    OHLCV,
    processed_at=TIMESTAMP,
    price_text=TEXT,
    time_text=TEXT,
)


def held(df: DataFrame) -> DataFrame:
    """Materialize a small DataFrame, such as the result of a limit, in driver memory to avoid recomputing it."""
    return df.sparkSession.createDataFrame(df.toArrow(), df.schema)


def _descending(*names: str) -> list[Column]:
    return [desc_nulls_last(name) for name in names]


def _top_n(
    df: DataFrame, order_by: Sequence[Column], limit: int, per_symbol: bool
) -> DataFrame:
    """Return the top ``limit`` rows, globally or per symbol, numbered from 1 in ``row_no``."""
    if per_symbol:
        row_number = F.row_number().over(
            Window.partitionBy("symbol").orderBy(*order_by)
        )
        return df.withColumn("row_no", row_number).filter(col("row_no") <= limit)
    return (
        df.orderBy(*order_by)
        .limit(limit)
        .withColumn("row_no", F.row_number().over(Window.orderBy(*order_by)))
    )


def latest_trades(
    trades: DataFrame, limit: int = TRADE_ROWS, per_symbol: bool = False
) -> DataFrame:
    """Return the latest trades by trade time; ``row_no`` 1 is the most recent."""
    order_by = [
        *_descending("trade_time", "trade_id"),
        asc("symbol"),
        *_descending("price", "quantity", "processed_at"),
    ]
    return _top_n(trades.select(*SERVED_TRADE_COLUMNS), order_by, limit, per_symbol)


def _rank_latest_candles(candles: DataFrame, limit: int, per_symbol: bool) -> DataFrame:
    tiebreakers = [
        name for name in candles.columns if name not in ("window_start", "symbol")
    ]
    return _top_n(
        candles,
        [desc("window_start"), asc("symbol"), *_descending(*tiebreakers)],
        limit,
        per_symbol,
    )


def latest_candles(
    candles: DataFrame, limit: int = CANDLE_ROWS, per_symbol: bool = False
) -> DataFrame:
    """Return the latest candles; ``row_no`` 1 is the most recent. The limit counts rows, so gaps widen the time range."""
    return _rank_latest_candles(candles.select(*CANDLE.names), limit, per_symbol)


def chart_series(
    candles: DataFrame, limit: int = CANDLE_ROWS, per_symbol: bool = False
) -> DataFrame:
    """Return OHLCV values and trade counts for the latest candles; ``point_no`` 1 is the oldest of them."""
    latest = _rank_latest_candles(
        candles.select(*(CHART_POINT_COLUMNS if per_symbol else CANDLE.names)),
        limit,
        per_symbol,
    )
    oldest_first = Window.partitionBy(["symbol"] if per_symbol else []).orderBy(
        desc("row_no")
    )
    return latest.select(
        "symbol",
        F.row_number().over(oldest_first).alias("point_no"),
        "window_start",
        *OHLCV.names,
    )


def latest_prices(trades: DataFrame) -> DataFrame:
    """Return the ID, price and time of each symbol's latest trade. Also supports streaming in update mode."""
    return (
        trades.groupBy("symbol")
        .agg(last_trade().alias("last"))
        .select(
            "symbol",
            "last.trade_id",
            col("last.price").alias("latest_price"),
            col("last.trade_time").alias("latest_trade_time"),
        )
    )


def ticker(trades: DataFrame) -> DataFrame:
    """Return exactly one row: the latest trade's symbol, price and time, plus display text (a placeholder if no data)."""
    latest = latest_trades(trades, 1).agg(
        *[first(name).alias(name) for name in ("symbol", "price", "trade_time")]
    )
    return latest.select(
        "*",
        price_text("price").alias("price_text"),
        time_text("trade_time").alias("time_text"),
    )


def ticker_per_symbol(trades: DataFrame, markets: DataFrame) -> DataFrame:
    """Return a ticker row for every listed or traded symbol."""
    return (
        latest_prices(trades)
        .join(markets.select("symbol"), "symbol", "full")
        .select(
            "symbol",
            "latest_price",
            "latest_trade_time",
            price_text("latest_price").alias("price_text"),
            time_text("latest_trade_time").alias("time_text"),
        )
    )


def dashboard_panels(
    trades: DataFrame,
    candles: DataFrame,
    trade_limit: int = TRADE_ROWS,
    candle_limit: int = CANDLE_ROWS,
) -> dict[str, DataFrame]:
    """Build the four panels for one refresh. Each table is scanned once, so the panels are mutually consistent."""
    recent_trades = held(latest_trades(trades, trade_limit))
    recent_candles = held(latest_candles(candles, candle_limit))
    return {
        "trades": recent_trades,
        "candles": recent_candles,
        "chart": chart_series(recent_candles, candle_limit).withColumnRenamed(
            "point_no", "row_no"
        ),
        "ticker": ticker(recent_trades).withColumn("row_no", lit(1)),
    }


def register_panels(panels: Mapping[str, DataFrame], prefix: str = "dashboard") -> None:
    """Register each panel as the temporary view ``<prefix>_<panel>``."""
    for name, df in panels.items():
        df.createOrReplaceTempView(f"{prefix}_{name}")


def union_panels(panels: Mapping[str, DataFrame]) -> DataFrame:
    """Union all panels into one DataFrame, filling missing columns with nulls."""
    tagged_panels = [df.withColumn("panel", lit(name)) for name, df in panels.items()]
    combined = reduce(
        lambda left, right: left.unionByName(right, allowMissingColumns=True),
        tagged_panels,
    )
    return combined.select(SNAPSHOT.names)
