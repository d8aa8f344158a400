"""GARCH(1,1) volatility per symbol, with variance targeting, fitted by maximum-likelihood grid search.

Given long-run variance ``v``, a return's conditional variance is ``v + alpha * excess``, where
``excess = beta * excess + (r**2 - v)`` over the preceding returns. This is one linear recurrence per beta,
so blocks of a symbol's history can be scored in parallel and their log-likelihoods summed.
"""

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, count, lit, log, max_by, struct
from pyspark.sql.types import DoubleType

from tickbars.functions.amounts import ratio
from tickbars.operators.candles import CANDLE_KEY
from tickbars.operators.history import get_close_prices
from tickbars.operators.ordered import OrderedSeries
from tickbars.operators.recurrence import Recurrence, scan_blocks
from tickbars.schemas import TEXT, TIMESTAMP, build_schema
from tickbars.workspace import materialize

MAX_PERSISTENCE = 0.999
# Multiples of 0.05, with finer steps where market data usually falls: small alpha, beta near 1.
ALPHAS = np.union1d(
    np.arange(20) / 20, [0.01, 0.02, 0.03, 0.04, 0.06, 0.08, 0.09, 0.12, 0.14]
)
BETAS = np.union1d(np.arange(20) / 20, [0.88, 0.92, 0.94, 0.96, 0.97, 0.98])

_SCORE_COLUMNS = ("alpha", "beta", "likelihood", "next_variance")
_BLOCK_SCORES_SCHEMA = build_schema(
    symbol=TEXT, window_start=TIMESTAMP, **dict.fromkeys(_SCORE_COLUMNS, DoubleType())
)


def _score_block(returns: pa.Table, excess: np.ndarray) -> pa.Table:
    """Compute the block's total log-likelihood and one-step-ahead variance for each valid (alpha, beta) pair."""
    squared_returns = returns["square"].to_numpy()
    long_run_variance = returns["mean_square"][0].as_py()
    scores = []
    for beta, excess_series in zip(BETAS, excess.T):
        alphas = ALPHAS[ALPHAS + beta <= MAX_PERSISTENCE]
        variances = long_run_variance + np.outer(alphas, excess_series)
        log_likelihood = (
            -(np.log(variances[:, :-1]) + squared_returns / variances[:, :-1]).sum(
                axis=1
            )
            / 2
        )
        scores.append(
            [alphas, np.full_like(alphas, beta), log_likelihood, variances[:, -1]]
        )
    score_columns = np.hstack(scores)
    block_keys = returns.select(CANDLE_KEY).take(
        np.zeros(score_columns.shape[1], dtype=int)
    )
    return pa.table([*block_keys.columns, *score_columns], _BLOCK_SCORES_SCHEMA.names)


def garch_volatility(candles: DataFrame, min_returns: int = 30) -> DataFrame:
    """Return ``alpha``, ``beta``, mean ``log_likelihood`` and ``next_volatility`` per symbol with a non-constant price."""
    lagged = (
        OrderedSeries.of_bars(get_close_prices(candles))
        .with_previous("close_price")
        .rows.filter("previous_close_price IS NOT NULL")
    )
    squared_return = log(ratio("close_price", "previous_close_price")) ** 2
    returns = materialize(lagged.select(*CANDLE_KEY, squared_return.alias("square")))
    symbol_stats = materialize(
        returns.groupBy("symbol")
        .agg(count("*").alias("return_count"), avg("square").alias("mean_square"))
        .filter((col("return_count") >= min_returns) & (col("mean_square") > 0))
    )
    recurrence = Recurrence(
        initial={str(beta): lit(0.0) for beta in BETAS},
        transition=np.diag(BETAS),
        inputs=[col("square") - col("mean_square")] * len(BETAS),
    )
    block_scores = scan_blocks(
        OrderedSeries.of_bars(returns.join(symbol_stats, "symbol")),
        recurrence,
        _score_block,
        _BLOCK_SCORES_SCHEMA,
    )
    fits = block_scores.groupBy("symbol", "alpha", "beta").agg(
        F.sum("likelihood").alias("likelihood"),
        max_by("next_variance", "window_start").alias("next_variance"),
    )
    ranking_key = struct("likelihood", -col("alpha"), -col("beta"))
    best_fits = fits.groupBy("symbol").agg(
        max_by(struct(*_SCORE_COLUMNS), ranking_key).alias("fit")
    )
    return symbol_stats.join(best_fits, "symbol").selectExpr(
        *symbol_stats.columns,
        "fit.alpha",
        "fit.beta",
        "fit.likelihood / return_count AS log_likelihood",
        "sqrt(fit.next_variance) AS next_volatility",
    )
