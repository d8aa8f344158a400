"""Score trading anomalies for manual review.

A symbol's baseline is the median and spread of each per-minute metric over its own history. Both are robust
to outliers, so anomalies do not distort the baseline. Each minute's robust z-scores are then combined into
pattern scores, each limited by its weakest signal:

* ``pump`` or ``dump``: high turnover together with a sharp price rise or fall;
* ``wash``: high turnover and many trades of repeated sizes, with little price movement;
* ``block``: high turnover dominated by a single trade;
* ``price_spike``: an unusually wide price range not explained by a pump or dump.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    greatest,
    least,
    lit,
    log,
    percentile_approx,
    struct,
    when,
)

from tickbars.functions.amounts import ratio
from tickbars.functions.times import MINUTE, floor_time
from tickbars.operators.candles import merge_candle_aggs, partial_candle_aggs
from tickbars.operators.trades import traded_value, filter_positive_amounts

# Lower bound on each metric's spread, so a single tick in a very stable market is not flagged.
MIN_SPREAD = {
    "log_turnover": 0.25,
    "log_trades": 0.25,
    "log_return": 0.001,
    "log_range": 0.001,
}
# Interquartile range of the standard normal distribution.
NORMAL_IQR = 1.349
# Price metrics have much heavier tails than log turnover, so their z-scores are down-weighted.
PRICE_WEIGHT = 0.5
RANGE_WEIGHT = 0.2
# Short histories are unreliable, so spreads are shrunk toward a prior of PRIOR_SPREAD_FACTOR * MIN_SPREAD,
# weighted as PRIOR_MINUTES observations.
PRIOR_SPREAD_FACTOR = 6
PRIOR_MINUTES = 20
REVIEW_THRESHOLD = 2.5


def compute_minute_metrics(trades: DataFrame) -> DataFrame:
    """Aggregate trades into metrics per symbol and traded minute."""
    minute = floor_time("trade_time", MINUTE).alias("minute_start")
    by_quantity = (
        filter_positive_amounts(trades)
        .groupBy("symbol", minute, "quantity")
        .agg(*partial_candle_aggs(), F.sum(traded_value()).alias("turnover"))
    )
    by_minute = by_quantity.groupBy("symbol", "minute_start").agg(
        *merge_candle_aggs(),
        F.sum("turnover").alias("turnover"),
        count("*").alias("sizes"),
        F.max("quantity").alias("largest"),
    )
    return by_minute.select(
        "symbol",
        "minute_start",
        "trade_count",
        "turnover",
        log("turnover").alias("log_turnover"),
        log("trade_count").alias("log_trades"),
        log(ratio("last_trade.price", "first_trade.price")).alias("log_return"),
        log(ratio("high_price", "low_price")).alias("log_range"),
        (1 - col("sizes") / col("trade_count")).alias("repeat_share"),
        (col("largest").cast("double") / col("total_volume")).alias("top_share"),
    )


def fit_profiles(minute_metrics: DataFrame) -> DataFrame:
    """Compute each symbol's baseline profile: ``history_minutes`` and the quartiles of each metric."""
    quartiles = [
        percentile_approx(metric, [0.25, 0.5, 0.75]).alias(f"usual_{metric}")
        for metric in MIN_SPREAD
    ]
    return minute_metrics.groupBy("symbol").agg(
        count("*").alias("history_minutes"), *quartiles
    )


def _robust_z_score(metric: str) -> Column:
    """Return the metric's signed deviation from the symbol's median, divided by its spread."""
    q1, median, q3 = (col(f"usual_{metric}")[index] for index in range(3))
    history_weight = col("history_minutes") / (col("history_minutes") + PRIOR_MINUTES)
    spread = (
        history_weight * (q3 - q1) / NORMAL_IQR
        + (1 - history_weight) * PRIOR_SPREAD_FACTOR * MIN_SPREAD[metric]
    )
    return (col(metric) - median) / greatest(spread, lit(MIN_SPREAD[metric]))


def score_minutes(
    minute_metrics: DataFrame,
    profiles: DataFrame,
    review_threshold: float = REVIEW_THRESHOLD,
) -> DataFrame:
    """Return each minute's top-scoring ``pattern`` and its ``score``; both are null for a symbol without a profile."""
    turnover_z = _robust_z_score("log_turnover")
    trades_z = _robust_z_score("log_trades")
    return_z = _robust_z_score("log_return") * PRICE_WEIGHT
    is_pump_or_dump = least(turnover_z, F.abs(return_z)) >= review_threshold
    pattern_scores = {
        "pump": least(turnover_z, return_z),
        "dump": least(turnover_z, -return_z),
        "wash": least(turnover_z, trades_z) * col("repeat_share") - F.abs(return_z),
        "block": when(col("top_share") > 0.5, turnover_z * col("top_share")).otherwise(
            0.0
        ),
        "price_spike": when(is_pump_or_dump, 0.0).otherwise(
            _robust_z_score("log_range") * RANGE_WEIGHT
        ),
    }
    candidates = [
        struct(score.alias("score"), lit(name).alias("pattern"))
        for name, score in pattern_scores.items()
    ]
    top_pattern = greatest(*candidates)
    scored = minute_metrics.join(profiles, "symbol", "left").withColumn(
        "strongest", when(col("history_minutes").isNotNull(), top_pattern)
    )
    needs_review = col("strongest.score") >= review_threshold
    return scored.select(
        "symbol",
        "minute_start",
        "trade_count",
        "turnover",
        "log_return",
        "repeat_share",
        "strongest.score",
        when(needs_review, col("strongest.pattern"))
        .when(~needs_review, "normal")
        .alias("pattern"),
        coalesce(needs_review, lit(False)).alias("needs_review"),
    )
