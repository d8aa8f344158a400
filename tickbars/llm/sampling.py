"""Deterministic, bounded-size samples for model training."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, shiftrightunsigned, xxhash64

from tickbars.workspace import materialize


def uniform(seed: int, *keys: Column | str) -> Column:
    """Hash the keys to a uniform value in the open interval (0, 1), so task retries produce the same value."""
    return (shiftrightunsigned(xxhash64(lit(seed), *keys), 12) + 0.5) / float(1 << 52)


def bounded_sample(df: DataFrame, key: str, limit: int, seed: int) -> DataFrame:
    """Sample at most ``limit`` rows by the hash of ``key``. A prefilter limits the sort to about twice that many."""
    random_value = uniform(seed, key)
    return (
        df.filter(random_value * df.count() <= 2 * limit + 100)
        .orderBy(random_value, key)
        .limit(limit)
    )


def sample_labels(
    labels: DataFrame, label_columns: Sequence[str], limit: int, seed: int
) -> DataFrame:
    """Sample the 0/1 ``label_columns`` of at most ``limit`` documents, so the result is safe to broadcast.

    Rows with a null id or only null labels are dropped. Conflicting labels for a document resolve to 1.
    """
    label_aggs = [
        F.max(col(name).cast("boolean").cast("int")).alias(name)
        for name in label_columns
    ]
    labeled_df = (
        labels.dropna(subset=["doc_id"])
        .dropna(how="all", subset=list(label_columns))
        .groupBy("doc_id")
        .agg(*label_aggs)
    )
    return materialize(bounded_sample(labeled_df, "doc_id", limit, seed))
