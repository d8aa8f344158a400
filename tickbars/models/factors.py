"""Common market factors: the leading principal components of all symbols' minute returns.

Uses MLlib's truncated SVD on a distributed matrix with one row per minute. With many symbols, it only
computes matrix-vector products, so the symbol-by-symbol covariance matrix is never materialized.
"""

import numpy as np
import pyarrow as pa
from pyspark.ml.feature import StandardScaler
from pyspark.ml.functions import array_to_vector
from pyspark.mllib.linalg.distributed import RowMatrix
from pyspark.mllib.util import MLUtils
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import (
    array_append,
    array_max,
    array_repeat,
    coalesce,
    collect_list,
    concat,
    flatten,
    get,
    lit,
    row_number,
    sort_array,
    struct,
    transform,
)

from tickbars.operators.history import minute_returns
from tickbars.workspace import materialize

LOADING_SCHEMA = "factor_no int, symbol string, loading double, variance_share double"


def _build_return_vectors(returns: DataFrame, num_symbols: int) -> DataFrame:
    """Build one dense ``returns`` vector per minute, indexed by symbol ``place``, with 0 for missing returns."""

    def left_pad_zeros(entry: Column, index: Column) -> Column:
        gap = entry["place"] - coalesce(get("cells", index - 1)["place"], lit(-1)) - 1
        return array_append(array_repeat(lit(0.0), gap), entry["log_return"])

    entries = sort_array(collect_list(struct("place", "log_return"))).alias("cells")
    trailing_zeros = array_repeat(lit(0.0), num_symbols - 1 - array_max("cells.place"))
    vector = array_to_vector(
        concat(flatten(transform("cells", left_pad_zeros)), trailing_zeros)
    )
    return materialize(
        returns.groupBy("minute_start").agg(entries).select(vector.alias("returns"))
    )


def market_factors(candles: DataFrame, num_factors: int = 3) -> DataFrame:
    """Compute each symbol's ``loading`` per factor and each factor's ``variance_share``. Missing returns count as 0."""
    spark = candles.sparkSession
    returns = materialize(minute_returns(candles))
    symbol_index = row_number().over(Window.orderBy("symbol")) - 1
    symbols = materialize(
        returns.select("symbol").distinct().withColumn("place", symbol_index)
    )
    if not (num_symbols := symbols.count()):
        return spark.createDataFrame([], LOADING_SCHEMA)
    features = _build_return_vectors(returns.join(symbols, "symbol"), num_symbols)
    num_factors = min(num_factors, num_symbols)
    scaler = StandardScaler(
        withMean=True, withStd=False, inputCol="returns", outputCol="centred"
    ).fit(features)
    if not (
        sum_of_squares := (scaler.std.toArray() ** 2).sum() * (features.count() - 1)
    ):
        return spark.createDataFrame([], LOADING_SCHEMA)

    centred = MLUtils.convertVectorColumnsFromML(
        scaler.transform(features).select("centred")
    ).persist()
    try:
        svd = RowMatrix(centred).computeSVD(num_factors)
    finally:
        centred.unpersist()
    # The SVD omits zero-variance components. Any orthogonal directions can replace them, so complete the basis with QR.
    components = np.linalg.qr(
        np.hstack([svd.V.toArray(), np.eye(num_symbols, num_factors)])
    )[0][:, :num_factors]
    components *= np.where(components.sum(axis=0) < 0, -1, 1)
    variance_shares = (
        np.pad(svd.s.toArray(), (0, num_factors - len(svd.s))) ** 2 / sum_of_squares
    )
    row, factor = np.indices(components.shape, np.int32).reshape(2, -1)
    loadings = {
        "place": row,
        "factor_no": factor + 1,
        "loading": components.ravel(),
        "variance_share": variance_shares[factor],
    }
    symbol_loadings = spark.createDataFrame(pa.table(loadings)).join(symbols, "place")
    return symbol_loadings.select("factor_no", "symbol", "loading", "variance_share")
