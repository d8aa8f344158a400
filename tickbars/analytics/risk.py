"""Per-symbol risk metrics: realized volatility and maximum drawdown."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lag, log, sqrt, struct

from tickbars.functions.amounts import ratio
from tickbars.functions.times import to_date, to_micros
from tickbars.operators.history import get_close_prices
from tickbars.operators.ordered import OrderedSeries
from tickbars.operators.trades import minute_closes


def realized_volatility(trades: DataFrame) -> DataFrame:
    """Compute realized volatility per symbol and UTC date.

    This is the square root of the sum of squared log returns between successive minutes with trades.
    """
    closes = minute_closes(trades).withColumn("trade_date", to_date("minute_start"))
    previous_close = lag("close_price").over(
        Window.partitionBy("symbol", "trade_date").orderBy("minute_start")
    )
    log_returns = closes.withColumn("move", log(ratio("close_price", previous_close)))
    return log_returns.groupBy("symbol", "trade_date").agg(
        count("move").alias("return_count"),
        sqrt(F.sum(col("move") * col("move"))).alias("volatility"),
        F.max(F.abs("move")).alias("largest_move"),
    )


def max_drawdown(candles: DataFrame) -> DataFrame:
    """Return each symbol's maximum close price drawdown with its peak and trough. Ties resolve to the earliest."""
    peak_candidate = struct(
        "close_price", (-to_micros("window_start")).alias("earliness"), "window_start"
    )
    running_peaks = (
        OrderedSeries.of_bars(get_close_prices(candles))
        .with_running_max("peak", peak_candidate)
        .rows
    )
    drawdown_candidate = struct(
        ratio(col("peak.close_price") - col("close_price"), "peak.close_price").alias(
            "drawdown"
        ),
        peak_candidate["earliness"].alias("earliness"),
        col("peak.window_start").alias("peak_start"),
        col("peak.close_price").alias("peak_price"),
        col("window_start").alias("trough_start"),
        col("close_price").alias("trough_price"),
    )
    return (
        running_peaks.groupBy("symbol")
        .agg(F.max(drawdown_candidate).alias("worst"))
        .select("symbol", "worst.*")
        .drop("earliness")
    )
