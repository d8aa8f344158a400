"""Trading regimes: k-means clusters of symbol-hours by activity, price range and trade concentration."""

from pyspark.ml import Pipeline
from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import StandardScaler, VectorAssembler
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import count, lit, log, log1p

from tickbars.functions.amounts import ratio, total
from tickbars.functions.times import HOUR, floor_time
from tickbars.operators.trades import filter_positive_amounts
from tickbars.workspace import materialize

BASIS_POINTS = 10_000
FEATURES = ("log_trades", "log_range", "top_share")


def hourly_features(trades: DataFrame) -> DataFrame:
    """Compute log trade count, log range in basis points and the largest trade's volume share per symbol and hour."""
    hourly_groups = filter_positive_amounts(trades).groupBy(
        "symbol", floor_time("trade_time", HOUR).alias("hour_start")
    )
    return hourly_groups.agg(
        log(count("*")).alias("log_trades"),
        log1p(
            ratio(F.max("price") - F.min("price"), F.min("price")) * BASIS_POINTS
        ).alias("log_range"),
        (F.max("quantity").cast("double") / total("quantity")).alias("top_share"),
    )


def trading_regimes(
    trades: DataFrame, num_regimes: int = 4, seed: int = 1
) -> DataFrame:
    """Return :func:`hourly_features` with a ``regime`` label from k-means on the standardised features."""
    features = materialize(hourly_features(trades))
    if features.isEmpty():
        return features.withColumn("regime", lit(0))
    stages = [
        VectorAssembler(inputCols=list(FEATURES), outputCol="raw"),
        StandardScaler(inputCol="raw", outputCol="features", withMean=True),
        KMeans(k=num_regimes, predictionCol="regime", seed=seed, maxIter=50, tol=0.01),
    ]
    return (
        Pipeline(stages=stages)
        .fit(features)
        .transform(features)
        .select(*features.columns, "regime")
    )
