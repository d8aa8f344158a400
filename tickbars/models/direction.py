"""Predict the probability that a symbol's next close is higher, using logistic regression on its recent candles.

Because of bid-ask bounce, a close at the top of the recent range tends to be followed by a lower one. Price
differences are normalized by the recent mean absolute price change, so one model can serve all symbols.
"""

from datetime import datetime

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    expr,
    lag,
    lit,
    signum,
    struct,
    tanh,
    try_divide,
)

from tickbars.functions.times import time_literal
from tickbars.operators.history import get_close_prices
from tickbars.operators.ordered import OrderedSeries

LOOKBACK_CANDLES = 10
FEATURES = (
    "position",
    "body",
    "body_sign",
    "move",
    "move_sign",
    "from_previous_middle",
    "from_mean",
)


def _with_lagged_features(rows: DataFrame, window: WindowSpec) -> DataFrame:
    """Add the previous candle's features to each row as an ``example`` struct."""
    open_price, high, low, close = (
        col(f"{name}_price").cast("double") for name in ("open", "high", "low", "close")
    )
    lookback_window = window.rowsBetween(1 - LOOKBACK_CANDLES, 0)

    def normalize(price_diff: Column) -> Column:
        return tanh(try_divide(price_diff, "usual_step"))

    feature_exprs = {
        "position": tanh(try_divide(2 * close - high - low, high - low)),
        "body": normalize(close - open_price),
        "body_sign": signum(close - open_price),
        "move": normalize(col("step")),
        "move_sign": signum("step"),
        "from_previous_middle": normalize(close - lag((high + low) / 2).over(window)),
        "from_mean": normalize((close - avg(close).over(lookback_window)) / 2),
    }
    example_struct = struct("window_start", "close_price", *FEATURES)
    return (
        rows.withColumn("step", close - lag(close).over(window))
        .withColumn("usual_step", avg(F.abs("step")).over(lookback_window))
        .withColumns(
            {name: coalesce(feature_exprs[name], lit(0.0)) for name in FEATURES}
        )
        .withColumn("example", lag(example_struct).over(window))
    )


def examples(candles: DataFrame) -> DataFrame:
    """Build features, the ``went_up`` label and ``next_start`` for each candle followed by a different close."""
    series = OrderedSeries.of_bars(
        get_close_prices(candles, "open_price", "high_price", "low_price")
    )
    pairs = series.with_lookback(
        LOOKBACK_CANDLES + 1, _with_lagged_features
    ).rows.filter("close_price <> example.close_price")
    return pairs.selectExpr(
        "symbol",
        "example.*",
        "close_price > example.close_price AS went_up",
        "window_start AS next_start",
    )


def train(labelled: DataFrame, until: datetime, model_path: str) -> None:
    """Fit on the examples whose next candle starts before ``until`` and save the model to a new directory."""
    train_df = labelled.filter(col("next_start") < time_literal(until)).withColumn(
        "label", expr("double(went_up)")
    )
    stages = [VectorAssembler(inputCols=list(FEATURES), outputCol="features")]
    if not train_df.isEmpty():
        stages.append(
            LogisticRegression(family="binomial", regParam=0.01, maxIter=20, tol=1e-4)
        )
    Pipeline(stages=stages).fit(train_df).save(model_path)


def score(labelled: DataFrame, model_path: str) -> DataFrame:
    """Add ``up_probability`` from a saved model, falling back to 0.5 if the training set was empty."""
    scored = PipelineModel.load(model_path).transform(labelled)
    probability = (
        vector_to_array("probability")[1]
        if "probability" in scored.columns
        else lit(0.5)
    )
    return scored.select(
        "symbol", "window_start", "went_up", probability.alias("up_probability")
    )
