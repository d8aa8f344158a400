"""Forecast each active symbol's trade count for the next minute by regression on log counts.

The latest minute's count is noisy on its own, so the model also uses the symbol's activity over longer
trailing windows, its trades in the final seconds, which indicate an ongoing burst, and market-wide activity.
"""

from datetime import datetime

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.feature import PolynomialExpansion, VectorAssembler
from pyspark.ml.regression import LinearRegression
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_count,
    bit_or,
    col,
    count,
    count_if,
    expm1,
    expr,
    greatest,
    least,
    lit,
    log1p,
    zeroifnull,
)

from tickbars.functions.times import MINUTE, floor_time, add_seconds, time_literal
from tickbars.operators.ordered import WindowFactory, with_range_windows
from tickbars.workspace import materialize

TRAILING_MINUTES = (5, 30, 360)
CLOSING_SECONDS = (3, 15)
COUNT_FEATURES = (
    "trade_count",
    "active_seconds",
    "active_symbols",
    *[f"last_{seconds}_seconds" for seconds in CLOSING_SECONDS],
    *[f"last_{minutes}_minutes" for minutes in TRAILING_MINUTES],
)
# Far above any real per-minute trade count; this cap only keeps extrapolated forecasts finite.
MAX_LOG_COUNT = 40.0


def _window_count_columns(until: WindowFactory) -> dict[str, Column]:
    trades = F.sum("trade_count")
    activity = F.sum("active_seconds")
    trailing = {
        f"last_{minutes}_minutes": activity.over(until(0))
        - zeroifnull(activity.over(until(-minutes * MINUTE)))
        for minutes in TRAILING_MINUTES
    }
    return {
        **trailing,
        "next_count": trades.over(until(MINUTE)) - trades.over(until(0)),
    }


def examples(trades: DataFrame) -> DataFrame:
    """Build features and the ``next_count`` target per symbol and traded minute, excluding the table's last minute."""
    second = col("second")
    minute_counts = materialize(
        trades.withColumn("second", F.second("trade_time"))
        .groupBy("symbol", floor_time("trade_time", MINUTE).alias("minute_start"))
        .agg(
            count("*").alias("trade_count"),
            bit_count(bit_or(expr("shiftleft(1L, second)"))).alias("active_seconds"),
            *[
                count_if(second >= MINUTE - seconds).alias(f"last_{seconds}_seconds")
                for seconds in CLOSING_SECONDS
            ],
        )
    )
    market_activity = minute_counts.groupBy("minute_start").agg(
        count("*").alias("active_symbols")
    )
    windowed = with_range_windows(
        minute_counts,
        "minute_start",
        _window_count_columns,
        back=max(TRAILING_MINUTES) * MINUTE,
        ahead=MINUTE,
    )
    labelled = windowed.filter(
        col("minute_start") < minute_counts.agg(F.max("minute_start")).scalar()
    )
    return labelled.join(market_activity, "minute_start").withColumns(
        {f"log_{name}": log1p(name) for name in COUNT_FEATURES}
    )


def train(labelled: DataFrame, until: datetime, model_path: str) -> None:
    """Fit on the examples whose next minute starts before ``until`` and save the model to a new directory."""
    train_df = labelled.filter(
        add_seconds("minute_start", MINUTE) < time_literal(until)
    )
    stages = [
        VectorAssembler(
            inputCols=[f"log_{name}" for name in COUNT_FEATURES], outputCol="counts"
        )
    ]
    if not train_df.isEmpty():
        stages.append(
            PolynomialExpansion(degree=2, inputCol="counts", outputCol="features")
        )
        stages.append(LinearRegression(solver="normal", regParam=0.01))
    Pipeline(stages=stages).fit(train_df.withColumn("label", log1p("next_count"))).save(
        model_path
    )


def score(labelled: DataFrame, model_path: str) -> DataFrame:
    """Add ``forecast`` from a saved model, falling back to the current count if the training set was empty."""
    scored = PipelineModel.load(model_path).transform(labelled)
    log_count = col(
        "prediction" if "prediction" in scored.columns else "log_trade_count"
    )
    forecast = expm1(least(greatest(log_count, lit(0.0)), lit(MAX_LOG_COUNT)))
    return scored.select(
        "symbol",
        "minute_start",
        "trade_count",
        "next_count",
        forecast.alias("forecast"),
    )
