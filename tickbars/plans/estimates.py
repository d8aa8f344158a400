"""Sketch-based estimates and fitted models."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from tickbars.analytics import sketches
from tickbars.functions.times import time_literal
from tickbars.models import activity, anomalies, direction, factors, garch, regimes
from tickbars.sources.dataset import read_table
from tickbars.workspace import materialize, create_temp_dir

DIRECTION_CUTOFF = datetime(2024, 2, 28)
ACTIVITY_CUTOFF = datetime(2024, 3, 1)


def approx_feed_latency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate hourly percentiles of the latency between trade, event and processing time."""
    return sketches.feed_latency(read_table(spark, data_dir, "stored_trades"))


def approx_trade_size_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store trade size sketches per symbol and day, then estimate daily and all-time percentiles from them."""
    table = sketches.size_sketch_table(spark, create_temp_dir(spark, "sizes"))
    table.replace(
        sketches.build_size_sketches(read_table(spark, data_dir, "stored_trades"))
    )
    return sketches.size_quantiles(table.read())


def approx_distinct_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct counts of trades, symbols and price levels per hour, per day and overall."""
    return sketches.distinct_counts(read_table(spark, data_dir, "stored_trades"))


def frequent_trade_sizes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find trade sizes that account for at least 1% of a symbol's trades."""
    return sketches.frequent_trade_sizes(read_table(spark, data_dir, "stored_trades"))


FREQUENT_TRADE_SIZES_SQL = """
    SELECT symbol, quantity, count(*) AS estimated_count,
        (sum(count(*)) OVER (PARTITION BY symbol))::BIGINT AS symbol_trades
    FROM stored_trades WHERE quantity > 0 GROUP BY symbol, quantity
    QUALIFY symbol_trades >= 100 AND estimated_count * 100 >= symbol_trades"""


def next_candle_direction(
    spark: SparkSession, data_dir: str, cutoff: datetime = DIRECTION_CUTOFF
) -> DataFrame:
    """Train on candles before the cutoff to predict whether the next close is higher, then score the rest."""
    examples = materialize(
        direction.examples(read_table(spark, data_dir, "stored_candles"))
    )
    model_path = f"{create_temp_dir(spark, 'direction')}/model"
    direction.train(examples, cutoff, model_path)
    return direction.score(
        examples.filter(col("window_start") >= time_literal(cutoff)), model_path
    )


def trade_count_forecast(
    spark: SparkSession, data_dir: str, cutoff: datetime = ACTIVITY_CUTOFF
) -> DataFrame:
    """Train on minutes before the cutoff to forecast trade counts, then score the rest."""
    examples = materialize(
        activity.examples(read_table(spark, data_dir, "stored_trades"))
    )
    model_path = f"{create_temp_dir(spark, 'activity')}/model"
    activity.train(examples, cutoff, model_path)
    return activity.score(
        examples.filter(col("minute_start") >= time_literal(cutoff)), model_path
    )


def garch_volatility(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit a GARCH(1,1) model per symbol and forecast the next candle's volatility."""
    return garch.garch_volatility(read_table(spark, data_dir, "stored_candles"))


def trading_regime_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster symbol-hours into four trading regimes."""
    return regimes.trading_regimes(read_table(spark, data_dir, "stored_trades"))


def market_factors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the top three common factors of minute returns and each symbol's factor loadings."""
    return factors.market_factors(read_table(spark, data_dir, "stored_candles"))


def unusual_trading_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each traded minute for anomalies against its symbol's baseline and label the pattern it resembles."""
    minute_metrics = materialize(
        anomalies.compute_minute_metrics(read_table(spark, data_dir, "stored_trades"))
    )
    return anomalies.score_minutes(
        minute_metrics, materialize(anomalies.fit_profiles(minute_metrics))
    )
