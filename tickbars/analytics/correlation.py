"""Pairwise Pearson correlation of minute returns, over the minutes where both symbols have data.

A self-join on minute would emit one row per pair per minute. Instead, symbols are hashed into tiles
and minutes into shards. Each task loads two tiles of one shard as small matrices and computes their
pairwise moments with matrix products. Spark then merges the moments across shards.
"""

from math import ceil, comb

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    countDistinct,
    explode,
    greatest,
    least,
    lit,
    max_by,
    pmod,
    sequence,
    sqrt,
    when,
    xxhash64,
)

from tickbars.operators.history import minute_returns
from tickbars.session import get_shuffle_partitions
from tickbars.workspace import materialize

SYMBOLS_PER_TILE = 128
MINUTES_PER_SHARD = 10_000
# A centred sum of squares below this fraction of the raw sum is unreliable due to catastrophic cancellation.
_CANCELLATION_THRESHOLD = 1e-4

_MOMENTS = ("mean_a", "mean_b", "square_a", "square_b", "product")
_MOMENT_SCHEMA = "symbol_a string, symbol_b string, n bigint, " + ", ".join(
    f"{name} double" for name in _MOMENTS
)


def _centre_rows(values: np.ndarray, mask: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return each row's mean and deviations where ``mask`` is set. Deviations are exactly zero for a constant row."""
    reference = np.take_along_axis(values, mask.argmax(axis=1)[:, None], axis=1)
    offsets = (values - reference) * mask
    mean_offset = offsets.sum(axis=1, keepdims=True) / mask.sum(axis=1, keepdims=True)
    return (reference + mean_offset).ravel(), (offsets - mean_offset) * mask


def _compute_stable_moments(
    values: np.ndarray, mask: np.ndarray, symbol_index: int, other_indices: np.ndarray
) -> list[np.ndarray]:
    """Compute moments between one symbol and several others, centring before multiplying for numerical stability."""
    overlap_mask = mask[symbol_index] * mask[other_indices]
    mean_a, a = _centre_rows(
        np.broadcast_to(values[symbol_index], overlap_mask.shape), overlap_mask
    )
    mean_b, b = _centre_rows(values[other_indices], overlap_mask)
    return [
        mean_a,
        mean_b,
        (a * a).sum(axis=1),
        (b * b).sum(axis=1),
        (a * b).sum(axis=1),
    ]


def _compute_block_moments(key: tuple[pa.Scalar, ...], returns: pa.Table) -> pa.Table:
    """Compute the count, means and centred sums for each symbol pair assigned to this tile pair."""
    symbols = returns["symbol"].unique().sort()
    row_indices = pc.index_in(returns["symbol"], symbols).to_numpy()
    minutes, col_indices = np.unique(
        returns["minute_start"].to_numpy(), return_inverse=True
    )
    values, mask = np.zeros((2, len(symbols), len(minutes)))
    values[row_indices, col_indices], mask[row_indices, col_indices] = (
        returns["log_return"].to_numpy(),
        1,
    )
    tiles = np.zeros(len(symbols))
    tiles[row_indices] = returns["tile"].to_numpy()

    # Cell [a, b] sums symbol a's values over the minutes where symbol b also has data.
    counts = mask @ mask.T
    sums = values @ mask.T
    squares = values**2 @ mask.T
    in_block = (tiles[:, None] == tiles) == (key[0] == key[1])
    a, b = np.nonzero(np.triu((counts > 0) & in_block, 1))
    n = counts[a, b]
    sum_a = sums[a, b]
    sum_b = sums[b, a]
    square_a = squares[a, b] - sum_a**2 / n
    square_b = squares[b, a] - sum_b**2 / n
    moments = np.array(
        [
            sum_a / n,
            sum_b / n,
            square_a,
            square_b,
            (values @ values.T)[a, b] - sum_a * sum_b / n,
        ]
    )

    is_unstable = (n > 1) & (
        (square_a < _CANCELLATION_THRESHOLD * squares[a, b])
        | (square_b < _CANCELLATION_THRESHOLD * squares[b, a])
    )
    for symbol_index in np.unique(a[is_unstable]):
        pair_mask = is_unstable & (a == symbol_index)
        moments[:, pair_mask] = _compute_stable_moments(
            values, mask, symbol_index, b[pair_mask]
        )
    columns = [symbols.take(a), symbols.take(b), n.astype(np.int64), *moments]
    return pa.table(columns, ["symbol_a", "symbol_b", "n", *_MOMENTS])


def _compute_shard_moments(returns: DataFrame, symbols_per_tile: int) -> DataFrame:
    """Compute pairwise moments per shard, with enough shards to bound task size and use all cores."""
    num_symbols, num_minutes = returns.agg(
        countDistinct("symbol"), countDistinct("minute_start")
    ).first()
    num_tiles = max(1, ceil(num_symbols / symbols_per_tile))
    num_shards = ceil(
        max(
            num_minutes / MINUTES_PER_SHARD,
            get_shuffle_partitions(returns.sparkSession) / comb(num_tiles + 1, 2),
        )
    )
    tiled_returns = returns.select(
        "symbol",
        "minute_start",
        "log_return",
        pmod(xxhash64("symbol"), lit(num_tiles)).alias("tile"),
        explode(sequence(lit(0), lit(num_tiles - 1))).alias("partner"),
    )
    block_keys = {
        "low_tile": least("tile", "partner"),
        "high_tile": greatest("tile", "partner"),
        "shard": pmod(xxhash64("minute_start"), lit(num_shards)),
    }
    return (
        tiled_returns.withColumns(block_keys)
        .groupBy(*block_keys)
        .applyInArrow(_compute_block_moments, _MOMENT_SCHEMA)
    )


def return_correlations(
    candles: DataFrame, min_minutes: int = 5, symbols_per_tile: int = SYMBOLS_PER_TILE
) -> DataFrame:
    """Compute the correlation of returns for each symbol pair with at least ``min_minutes`` overlapping minutes.

    ``shared_minutes`` is the size of the overlap. ``correlation`` is null if either symbol's returns are constant.
    """
    shard_moments = _compute_shard_moments(
        materialize(minute_returns(candles)), symbols_per_tile
    )
    # Shift each pair's shard means by the mean of its largest shard to keep the merge exact for constant returns.
    pair_window = Window.partitionBy("symbol_a", "symbol_b")
    n = col("n")
    shifted_moments = shard_moments.withColumns(
        {
            name: col(name) - max_by(name, n).over(pair_window)
            for name in ("mean_a", "mean_b")
        }
    )

    def merge_moment(moment: str, left_mean: str, right_mean: str) -> Column:
        left_mean = col(left_mean)
        right_mean = col(right_mean)
        return (
            F.sum(moment)
            + F.sum(n * left_mean * right_mean)
            - F.sum(n * left_mean) * F.sum(n * right_mean) / F.sum(n)
        )

    denominator = sqrt(
        merge_moment("square_a", "mean_a", "mean_a")
        * merge_moment("square_b", "mean_b", "mean_b")
    )
    correlation = merge_moment("product", "mean_a", "mean_b") / denominator
    clamped_correlation = when(
        denominator > 0, greatest(least(correlation, lit(1.0)), lit(-1.0))
    )
    pairs = shifted_moments.groupBy("symbol_a", "symbol_b").agg(
        F.sum(n).alias("shared_minutes"), clamped_correlation.alias("correlation")
    )
    return pairs.filter(col("shared_minutes") >= min_minutes)
