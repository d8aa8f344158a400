"""Select documents by importance resampling (Xie, Santurkar, Ma and Liang, 2023).

Two bag-of-n-grams models over hashed features describe the target text and the raw corpus. A document's weight
is its likelihood ratio under the two models. Adding Gumbel noise to the log weights and taking the top ``k``
samples ``k`` documents without replacement, in proportion to their weights.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from math import ceil

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    broadcast,
    coalesce,
    col,
    floor,
    lit,
    log,
    shiftright,
    struct,
)

from tickbars.llm.arrays import hash_combine, concat_ranges, window_hashes
from tickbars.llm.sampling import sample_labels, uniform
from tickbars.llm.words import (
    select_texts,
    slice_batches,
    text_slices,
    sanitize_utf8,
    tokenize_with_punctuation,
)
from tickbars.workspace import materialize

NUM_BUCKETS = 1 << 15
# A token that starts an n-gram of this length already seen in the same document goes to a dedicated bucket.
# Otherwise a bag-of-n-grams model could not distinguish prose from a single repeated line.
COPY_LENGTH = 4
COPY_BUCKET = NUM_BUCKETS
# Log weights of longer documents are normalized to this many tokens to avoid length bias.
PASSAGE_TOKENS = 64
# Priorities are fixed-point numbers with this many fractional bits. Radix selection uses DIGIT_BITS per digit.
FRACTION_BITS = 32
DIGIT_BITS = 16


@dataclass(frozen=True)
class ImportanceModel:
    """Per-bucket log ratios of target to raw probability, and the estimated fraction of target-like documents."""

    log_ratios: np.ndarray
    target_share: float


def _extract_features(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return each token's document index and two rows of hash buckets: its unigram and the bigram ending at it."""
    tokens = tokenize_with_punctuation(texts)
    hashes = tokens.hashes()
    doc_indices = tokens.owners()
    prev_hashes = np.roll(hashes, 1)
    prev_hashes[tokens.offsets[:-1][tokens.counts > 0]] = 0
    buckets = (
        np.stack([hashes, hash_combine(prev_hashes, hashes)])
        & np.uint64(NUM_BUCKETS - 1)
    ).view(np.int64)
    starts = concat_ranges(tokens.offsets[:-1], tokens.window_counts(COPY_LENGTH))
    ngram_hashes = hash_combine(
        window_hashes(hashes, COPY_LENGTH)[starts], doc_indices[starts]
    )
    buckets[:, starts[pd.Index(ngram_hashes).duplicated()]] = COPY_BUCKET
    return doc_indices, buckets


def _count_features(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    raw, target = np.zeros((2, NUM_BUCKETS + 1), np.int64)
    for batch in slice_batches(batches):
        doc_indices, buckets = _extract_features(batch["text"])
        in_target = batch["in_target"].to_numpy(zero_copy_only=False)[doc_indices]
        raw += np.bincount(buckets.ravel(), minlength=len(raw))
        target += np.bincount(
            buckets.compress(in_target, axis=1).ravel(), minlength=len(raw)
        )
    nonzero_buckets = np.flatnonzero(raw)
    yield pa.record_batch(
        {
            "bucket": nonzero_buckets,
            "raw": raw[nonzero_buckets],
            "target": target[nonzero_buckets],
        }
    )


def fit_importance(
    docs: DataFrame, labels: DataFrame, max_labels: int = 200_000, seed: int = 0
) -> ImportanceModel:
    """Fit the raw model on all ``docs`` and the target model on those with ``quality`` 1.

    Uses at most ``max_labels`` labels and ignores null labels. The target model is smoothed towards the raw
    model, so all weights are equal if there are no target documents. ``target_share`` is the Laplace-smoothed
    fraction of labelled documents with quality 1, or 1 if none are labelled.
    """
    sample = broadcast(sample_labels(labels, ["quality"], max_labels, seed))
    texts = select_texts(docs).join(sample, "doc_id", "left")
    flagged_df = texts.select("text", col("quality").eqNullSafe(1).alias("in_target"))
    partial_counts = flagged_df.mapInArrow(
        _count_features, "bucket long, raw long, target long"
    )
    bucket, *sums = map(
        np.asarray,
        partial_counts.groupBy("bucket").sum("raw", "target").toArrow().columns,
    )
    raw, target = counts = np.zeros((2, NUM_BUCKETS + 1))
    counts[:, bucket] = sums
    raw_probability = (raw + 1) / (raw + 1).sum()
    target_probability = (target + NUM_BUCKETS * raw_probability) / (
        target.sum() + NUM_BUCKETS
    )
    num_positive, num_labelled = texts.select(
        F.sum("quality"), F.count("quality")
    ).first()
    return ImportanceModel(
        np.log(target_probability / raw_probability),
        (num_positive + 1) / (num_labelled + 2) if num_labelled else 1,
    )


def _compute_weights(
    docs: DataFrame, passthrough_col: Column, model: ImportanceModel, seed: int
) -> DataFrame:
    """Return ``passthrough_col``, ``log_weight`` and the Gumbel-perturbed ``priority``.

    Both scores are null for documents with no tokens.
    """
    log_ratios = model.log_ratios

    @arrow_udf("double")
    def compute_log_weight(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in (texts[rows] for texts in batches for rows in text_slices(texts)):
            doc_indices, buckets = _extract_features(texts)
            lengths = np.bincount(doc_indices, minlength=len(texts))
            total = np.bincount(
                doc_indices, log_ratios[buckets].sum(axis=0), len(texts)
            )
            yield pa.array(
                total * PASSAGE_TOKENS / np.maximum(lengths, PASSAGE_TOKENS),
                mask=lengths == 0,
            )

    noise = -log(-log(uniform(seed, "doc_id", "text")))
    weighted_df = docs.select(
        passthrough_col,
        compute_log_weight(sanitize_utf8()).alias("log_weight"),
        noise.alias("noise"),
    )
    priority = floor((col("log_weight") + col("noise")) * float(1 << FRACTION_BITS))
    return weighted_df.withColumn("priority", priority).drop("noise")


def _find_priority_cutoff(weighted_df: DataFrame, keep_share: float) -> int | None:
    """Find the exact k-th largest priority using histogram-based radix selection to avoid a global sort."""
    candidates = weighted_df.select("priority").dropna()
    k = ceil(keep_share * candidates.count())
    if not k:
        return None
    for shift in range(FRACTION_BITS, -1, -DIGIT_BITS):
        prefix_col = shiftright("priority", shift)
        for prefix, count in sorted(
            candidates.groupBy(prefix_col).count().collect(), reverse=True
        ):
            if count >= k:
                break
            k -= count
        candidates = candidates.filter(prefix_col == prefix)
    return prefix


def _prepare_sample(
    docs: DataFrame, model: ImportanceModel, keep_share: float | None, seed: int
) -> tuple[DataFrame, Column]:
    keep_share = model.target_share if keep_share is None else keep_share
    if not 0 <= keep_share <= 1:
        raise ValueError("keep_share must lie between 0 and 1")
    weighted_df = materialize(_compute_weights(docs, col("doc_id"), model, seed))
    return weighted_df, coalesce(
        col("priority") >= lit(_find_priority_cutoff(weighted_df, keep_share)),
        lit(False),
    )


def resample(
    docs: DataFrame,
    model: ImportanceModel,
    keep_share: float | None = None,
    seed: int = 0,
) -> DataFrame:
    """Return ``doc_id``, ``log_weight`` and a ``kept`` flag for each input row.

    Samples a ``keep_share`` fraction (default: the model's ``target_share``) of the documents that have tokens,
    rounding the count up. Null or blank texts get a null weight and are never kept. The noise depends only on the
    seed, id and text, so duplicate rows have equal priority. All rows tied at the cutoff are kept.
    """
    weighted_df, is_sampled = _prepare_sample(docs, model, keep_share, seed)
    return weighted_df.select("doc_id", "log_weight", is_sampled.alias("kept"))


def filter_sampled(
    docs: DataFrame,
    model: ImportanceModel,
    keep_share: float | None = None,
    seed: int = 0,
) -> DataFrame:
    """Return the rows selected by ``resample`` with all their columns. Recomputes weights to avoid a shuffle."""
    _, is_sampled = _prepare_sample(docs, model, keep_share, seed)
    return (
        _compute_weights(docs, struct("*").alias("row"), model, seed)
        .filter(is_sampled)
        .select("row.*")
    )
