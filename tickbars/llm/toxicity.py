"""Multi-label toxicity classification with a classifier chain (Read, Pfahringer, Holmes and Frank, 2011).

Each category has a logistic regression model whose features are term presence and the probabilities of the
preceding categories. Training uses out-of-fold probabilities, so the weights that later models give them
reflect their accuracy on unseen text. Feature selection runs in Spark over all terms in the labelled sample,
and each model is fitted on its own top-ranked terms.
"""

from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from itertools import product

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    arrow_udf,
    avg,
    broadcast,
    coalesce,
    col,
    lit,
    pmod,
    row_number,
    when,
)
from pyspark.sql.types import DoubleType, StructField, StructType

from tickbars.llm.arrays import (
    from_lists,
    lengths_to_offsets,
    lengths_to_segment_ids,
    concat_ranges,
    run_offsets,
    to_lists,
)
from tickbars.llm.logistic import Features, fit_logistic, sigmoid
from tickbars.llm.sampling import sample_labels
from tickbars.llm.shingles import build_shingle_sets
from tickbars.llm.words import (
    hash_strings,
    map_texts,
    select_texts,
    text_slices,
    sanitize_utf8,
    tokenize_with_punctuation,
)
from tickbars.workspace import materialize

# Token prefixes of these lengths also count as terms, so inflected forms share the weight of their stem.
STEM_LENGTHS = range(3, 8)
MAX_CANDIDATES = 1000
PENALTY_HALVINGS = 2


@dataclass(frozen=True)
class CategoryModel:
    """Logistic model for one category. ``weights`` are keyed by term hash or by the name of a preceding category.

    A text belongs to the category if its probability is above ``threshold``.
    """

    category: str
    intercept: float
    weights: dict[int | str, float]
    threshold: float


def _distinct_pairs(
    text_ids: np.ndarray, codes: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    pairs = np.sort(text_ids << 32 | codes)
    return np.divmod(pairs[run_offsets(pairs)[:-1]], 1 << 32)


def _extract_terms(
    texts: pa.Array, term_index: pd.Index | None = None
) -> tuple[np.ndarray, np.ndarray, pd.Index]:
    """Return distinct (text, term) index pairs and ``term_index``, which defaults to all term hashes in ``texts``.

    A term counts once per text, so its contribution does not depend on the text's length.
    """
    tokens = tokenize_with_punctuation(texts)
    stems = [
        pc.utf8_slice_codeunits(tokens.vocabulary, 0, length).dictionary_encode()
        for length in STEM_LENGTHS
    ]
    hashes = [
        hash_strings(tokens.vocabulary),
        *(hash_strings(stem.dictionary)[stem.indices] for stem in stems),
    ]
    hashes = np.column_stack(hashes).view(np.int64)
    term_index = (
        pd.Index(pd.unique(hashes.ravel())) if term_index is None else term_index
    )
    positions = term_index.get_indexer(hashes.ravel()).reshape(hashes.shape)
    counts = (positions >= 0).sum(axis=1)
    text_ids, codes = _distinct_pairs(tokens.owners(), tokens.codes)
    term_ids = positions[positions >= 0][
        concat_ranges(lengths_to_offsets(counts)[codes], counts[codes])
    ]
    return *_distinct_pairs(np.repeat(text_ids, counts[codes]), term_ids), term_index


def _build_examples(
    docs: DataFrame, sample: DataFrame, categories: Sequence[str], num_folds: int
) -> DataFrame:
    """Return the ``text``, ``labels`` and ``fold`` of the non-blank sampled documents.

    Documents are deduplicated by their minimum shingle, so a large group of near-duplicates neither
    dominates training nor leaks across folds.
    """

    def add_dedup_key(batch: pa.RecordBatch) -> dict:
        offsets, shingles = build_shingle_sets(batch["text"], width=5)
        return {"key": shingles[offsets[:-1]]} | {
            name: batch[name] for name in ("doc_id", "text", "labels")
        }

    labels = broadcast(
        sample.select(
            "doc_id", array(*categories).cast("array<double>").alias("labels")
        )
    )
    texts = select_texts(docs.filter(col("text").rlike(r"\S"))).join(labels, "doc_id")
    keyed = map_texts(
        texts, add_dedup_key, "key long, doc_id long, text string, labels array<double>"
    )
    is_first = row_number().over(Window.partitionBy("key").orderBy("doc_id")) == 1
    return materialize(
        keyed.withColumn("first", is_first)
        .filter("first")
        .withColumn("fold", pmod("key", lit(num_folds)))
    )


def _select_top_terms(
    examples: DataFrame, model_keys: list[tuple[int, int]]
) -> list[list[int]]:
    """For each (category, held-out fold), select the terms most associated with the label in the training folds."""
    labels = [
        when(col("fold") != held_out, col("labels")[category])
        for category, held_out in model_keys
    ]
    means = examples.select([avg(label) for label in labels]).first()
    names = [str(index) for index in range(len(model_keys))]
    residuals = [
        coalesce(label - mean, lit(0.0)).alias(name)
        for label, mean, name in zip(labels, means, names)
    ]

    def sum_by_term(batch: pa.RecordBatch) -> dict:
        text_ids, term_ids, hashes = _extract_terms(batch["text"])
        sums = {
            name: np.bincount(term_ids, batch[name].to_numpy()[text_ids])
            for name in names
        }
        return {"term": hashes.to_numpy(), "texts": np.bincount(term_ids)} | sums

    schema = ", ".join(
        ["term long, texts long", *(f"`{name}` double" for name in names)]
    )
    sums = map_texts(examples.select("text", *residuals), sum_by_term, schema)
    sums = sums.groupBy("term").agg(
        *[F.sum(name).alias(name) for name in ("texts", *names)]
    )
    term_stats = sums.filter(col("texts") > 1).unpivot(
        ["term", "texts"], names, "model", "pull"
    )
    rank = row_number().over(
        Window.partitionBy("model").orderBy(-(col("pull") ** 2) / col("texts"), "term")
    )
    top_terms = sorted(
        term_stats.withColumn("rank", rank)
        .filter(col("rank") <= MAX_CANDIDATES)
        .select("term", "model")
        .collect()
    )
    return [[term for term, model in top_terms if model == name] for name in names]


def _build_training_data(
    examples: DataFrame, term_index: pd.Index
) -> tuple[Features, np.ndarray, np.ndarray]:
    """Collect the sparse term-presence features, flattened labels and fold assignments to the driver."""

    def encode_terms(batch: pa.RecordBatch) -> dict:
        text_ids, term_ids, _ = _extract_terms(batch["text"], term_index)
        term_lists = to_lists(
            text_ids.searchsorted(np.arange(len(batch) + 1)), term_ids.astype(np.int32)
        )
        return {"places": term_lists} | {
            name: batch[name] for name in ("key", "labels", "fold")
        }

    table = map_texts(
        examples,
        encode_terms,
        "places array<int>, key long, labels array<double>, fold long",
    ).toArrow()
    table = table.sort_by("key")
    offsets, term_ids = from_lists(table["places"])
    rows = lengths_to_segment_ids(np.diff(offsets))[np.argsort(term_ids, kind="stable")]
    rows = np.split(rows, np.bincount(term_ids, minlength=len(term_index)).cumsum())
    labels = from_lists(table["labels"])[1].to_numpy(zero_copy_only=False)
    return (
        {term: (term_rows, 1.0) for term, term_rows in zip(term_index, rows)},
        labels,
        table["fold"].to_numpy(),
    )


def _cross_validate(
    fold_features: Sequence[Features],
    y_true: np.ndarray,
    fold_ids: np.ndarray,
    max_penalty: float,
) -> tuple[float, np.ndarray]:
    """Select a penalty by cross-validation and return it with its out-of-fold probabilities.

    ``fold_features[i]`` holds the features selected with fold ``i`` held out. The penalty is halved, at most
    ``PENALTY_HALVINGS`` times, while that lowers the squared error by more than 1, the maximum for one example.
    """
    best_error = np.inf
    for penalty in max_penalty / 2 ** np.arange(PENALTY_HALVINGS + 1):
        oof_probs = np.zeros(len(fold_ids))
        for held_out, features in enumerate(fold_features):
            *_, probs = fit_logistic(
                features, np.where(fold_ids == held_out, np.nan, y_true), penalty
            )
            oof_probs[fold_ids == held_out] = probs[fold_ids == held_out]
        if (error := np.nansum((oof_probs - y_true) ** 2)) >= best_error - 1:
            break
        best_error = error
        best_result = (penalty, oof_probs)
    return best_result


def _find_best_threshold(probs: np.ndarray, y_true: np.ndarray) -> float:
    """Return the threshold that maximizes out-of-fold F1, floored at the lesser of the positive rate and 0.5."""
    probs = probs[~np.isnan(y_true)]
    y_true = y_true[~np.isnan(y_true)]
    if not y_true.any():
        return 0.5
    order = np.argsort(-probs, kind="stable")
    cutoff = np.argmax(
        y_true[order].cumsum() / (np.arange(1, len(order) + 1) + y_true.sum())
    )
    return float(
        max(
            np.append(probs[order], 0)[cutoff : cutoff + 2].mean(),
            min(y_true.mean(), 0.5),
        )
    )


def fit_classifier_chain(
    docs: DataFrame,
    labels: DataFrame,
    categories: Sequence[str],
    max_examples: int = 20_000,
    num_folds: int = 3,
    penalty: float = 0.1,
    seed: int = 0,
) -> list[CategoryModel]:
    """Fit one model for each 0/1 column of ``labels`` listed in ``categories``, in that order.

    At most ``max_examples`` labelled documents are used. A null label excludes a document from that category
    only. A category without labels always predicts 0.5. Each category starts from the lasso ``penalty`` and
    reduces it if that improves the out-of-fold predictions.
    """
    examples = _build_examples(
        docs,
        sample_labels(labels, categories, max_examples, seed),
        categories,
        num_folds,
    )
    # Each category's final model holds out fold ``num_folds``, which is empty, so it trains on all folds.
    model_keys = list(product(range(len(categories)), range(num_folds + 1)))
    candidates = _select_top_terms(examples, model_keys)
    term_index = pd.Index(sorted(set().union(*candidates)), dtype=np.int64)
    term_features, flat_labels, fold_ids = _build_training_data(examples, term_index)

    chain: list[CategoryModel] = []
    chain_features = {}
    for index, category in enumerate(categories):
        fold_terms = [
            terms
            for (category_index, _), terms in zip(model_keys, candidates)
            if category_index == index
        ]
        *fold_features, final_features = [
            chain_features | {term: term_features[term] for term in terms}
            for terms in fold_terms
        ]
        y_true = flat_labels[index :: len(categories)]
        best_penalty, oof_probs = _cross_validate(
            fold_features, y_true, fold_ids, penalty
        )
        intercept, weights, _ = fit_logistic(final_features, y_true, best_penalty)
        chain.append(
            CategoryModel(
                category, intercept, weights, _find_best_threshold(oof_probs, y_true)
            )
        )
        chain_features[category] = (np.arange(len(fold_ids)), oof_probs)
    return chain


def category_probabilities(
    chain: Sequence[CategoryModel], text_col: str = "text"
) -> Column:
    """Return a struct of per-category probabilities for the full text. Null or blank text scores 0 for all."""
    categories = [model.category for model in chain]
    term_index = pd.Index(
        sorted({term for model in chain for term in model.weights} - set(categories)),
        dtype=np.int64,
    )

    def predict(texts: pa.Array) -> pa.StructArray:
        text_ids, term_ids, _ = _extract_terms(texts, term_index)
        has_words = (
            pc.binary_length(pc.ascii_trim_whitespace(texts)).fill_null(0).to_numpy()
            > 0
        )
        probs = {}
        for model in chain:
            term_weights = np.array(
                [model.weights.get(term, 0.0) for term in term_index]
            )[term_ids]
            chain_logits = sum(
                model.weights.get(name, 0.0) * prob for name, prob in probs.items()
            )
            probs[model.category] = sigmoid(
                model.intercept
                + np.bincount(text_ids, term_weights, len(texts))
                + chain_logits
            )
        return pa.StructArray.from_arrays(
            [prob * has_words for prob in probs.values()], categories
        )

    @arrow_udf(StructType([StructField(name, DoubleType()) for name in categories]))
    def classify(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in batches:
            for rows in text_slices(texts):
                yield predict(texts[rows])

    return classify(sanitize_utf8(text_col))
