"""Exact nearest-rank percentiles: the value at rank ``ceil(percent * n / 100)`` in ascending order.

Duplicate values are counted before the shuffle, and a group's values are never collected into a list.
"""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, floor, log2, when, zeroifnull

from tickbars.operators.ordered import BLOCK_COLUMN, OrderedSeries, before, so_far
from tickbars.workspace import materialize

BUCKETS_PER_DOUBLING = 64
BLOCKS_PER_DOUBLING = 4096 * BUCKETS_PER_DOUBLING


def _places(df: DataFrame, keys: Sequence[str], column: str) -> DataFrame:
    """Return the ``count``, cumulative count (``last_place``) and ``group_size`` for each distinct value in a group."""
    window = Window.partitionBy(*keys)
    return (
        df.groupBy(*keys, column)
        .count()
        .withColumns(
            {
                "last_place": F.sum("count").over(so_far(window.orderBy(column))),
                "group_size": F.sum("count").over(window),
            }
        )
    )


def _reaches_percentile(rank: Column, percent: int) -> Column:
    return rank * 100 >= col("group_size") * percent


def percentiles(
    df: DataFrame, keys: Sequence[str], column: str, percents: Mapping[str, int]
) -> DataFrame:
    """Compute ``group_size`` and the named percentiles. Intended for groups that cover a short time range."""
    percentile_aggs = [
        F.min(when(_reaches_percentile(col("last_place"), percent), col(column))).alias(
            name
        )
        for name, percent in percents.items()
    ]
    return (
        _places(df, keys, column)
        .groupBy(*keys)
        .agg(F.max("group_size").alias("group_size"), *percentile_aggs)
    )


def _log_bucket(column: str, buckets_per_doubling: int) -> Column:
    return floor(log2(col(column).cast("double")) * buckets_per_doubling)


def bucketed_percentile(
    df: DataFrame, keys: Sequence[str], column: str, percent: int, name: str
) -> DataFrame:
    """Compute one percentile of a positive-valued column, for groups of any size.

    A log-scale histogram with buckets about 1% wide locates the bucket containing the target rank. Only that
    bucket's distinct values are then shuffled, and they are sorted in blocks in case its cardinality is high.
    """
    bucketed = df.withColumn("band", _log_bucket(column, BUCKETS_PER_DOUBLING))
    count_below = col("last_place") - col("count")
    target_buckets = (
        _places(bucketed, keys, "band")
        .filter(
            _reaches_percentile(col("last_place"), percent)
            & ~_reaches_percentile(count_below, percent)
        )
        .select(*keys, "band", "group_size", count_below.alias("below"))
    )
    value_counts = (
        bucketed.join(materialize(target_buckets), [*keys, "band"])
        .groupBy(*keys, "group_size", "below", column)
        .count()
    )
    series = OrderedSeries(
        value_counts.withColumn(BLOCK_COLUMN, _log_bucket(column, BLOCKS_PER_DOUBLING)),
        (column,),
        keys,
    )
    with_offsets = series.with_carry(
        F.sum("count"),
        lambda count, window: {"earlier": F.sum(count).over(before(window))},
    )
    rank = (
        col("below")
        + zeroifnull("earlier")
        + F.sum("count").over(so_far(series.within_block))
    )
    candidates = with_offsets.withColumn(
        "reached", _reaches_percentile(rank, percent)
    ).filter("reached")
    return candidates.groupBy(*keys).agg(F.min(column).alias(name))
