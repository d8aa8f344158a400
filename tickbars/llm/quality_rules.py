"""Interpretable quality rules: two fixed rules, followed by a decision list learned from labelled documents.

Feature extraction, training and evaluation use only built-in DataFrame functions.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import broadcast, col, greatest, lit, struct

from tickbars.llm.decision_list import Condition, Rule, first_matching_rule, learn_rules
from tickbars.llm.sampling import sample_labels, uniform
from tickbars.llm.text_statistics import text_statistics
from tickbars.workspace import materialize

BASE_RULES: tuple[Rule, ...] = (
    (Condition("n_words", above=False, threshold=49),),
    (Condition("repeat_word_share", above=True, threshold=0.5),),
)
REPORTED_STATISTICS = (
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
)
# Features available to the learned rules, each mapped to its (numerator, denominator).
RATIO_FEATURES = {
    "symbols_per_word": ("n_symbols", "n_words"),
    "mean_word_length": ("word_chars", "n_words"),
    "repeat_word_share": ("n_repeat_words", "n_words"),
    "distinct_word_share": ("n_distinct_words", "n_words"),
    "dup_line_share": ("n_dup_lines", "n_lines"),
    "words_per_line": ("n_words", "n_lines"),
    "capital_share": ("n_capitals", "word_chars"),
    "non_letter_share": ("n_non_letters", "word_chars"),
}


def _get_required_features(rules: Sequence[Rule]) -> list[str]:
    return [
        name
        for name in RATIO_FEATURES
        if any(condition.feature == name for rule in rules for condition in rule)
    ]


def _compute_features(
    docs: DataFrame,
    passthrough: list[Column],
    features: Sequence[str],
    counts: Sequence[str],
) -> DataFrame:
    """Return the ``passthrough`` columns, the requested ``counts`` and ``features``, and any counts they depend on."""
    statistics = text_statistics(
        col("text"),
        [*counts, *(count for name in features for count in RATIO_FEATURES[name])],
    )
    ratios = {
        name: col(numer) / greatest(denom, lit(1))
        for name, (numer, denom) in RATIO_FEATURES.items()
    }
    return docs.select(*passthrough, statistics).withColumns(
        {name: ratios[name] for name in features}
    )


def learn_quality_rules(
    docs: DataFrame, labels: DataFrame, max_examples: int = 20_000, seed: int = 0
) -> list[Rule]:
    """Learn rules to reject ``quality`` 0 documents that pass ``BASE_RULES``, using at most ``max_examples`` labels.

    Null labels are skipped, and no rules are learned without labels. Duplicate texts are assigned to the same
    side of the grow/prune split.
    """
    sample = broadcast(sample_labels(labels, ["quality"], max_examples, seed))
    flags = [
        (col("quality") == 0).alias("positive"),
        (uniform(seed, "text") < 1 / 3).alias("held_out"),
    ]
    examples = _compute_features(
        docs.select("doc_id", "text").join(sample, "doc_id"),
        flags,
        list(RATIO_FEATURES),
        ["n_words"],
    )
    uncovered = examples.filter(first_matching_rule(BASE_RULES).isNull()).select(
        "positive", "held_out", *RATIO_FEATURES
    )
    return learn_rules(materialize(uncovered), list(RATIO_FEATURES))


def evaluate_quality(docs: DataFrame, rules: Sequence[Rule]) -> DataFrame:
    """Return each row's ``doc_id``, ``REPORTED_STATISTICS``, ``base_failed``, ``kept`` and ``rejected_by`` rule.

    A null or empty text has no words and fails the base rules. Rows are evaluated independently, including those
    with null or duplicate ids. Other columns are ignored.
    """
    rules = [*BASE_RULES, *rules]
    rejected_by = first_matching_rule(rules)
    result_columns = {
        "base_failed": first_matching_rule(BASE_RULES).isNotNull(),
        "kept": rejected_by.isNull(),
        "rejected_by": rejected_by,
    }
    features_df = _compute_features(
        docs, [col("doc_id")], _get_required_features(rules), REPORTED_STATISTICS
    )
    return features_df.withColumns(result_columns).select(
        "doc_id", *REPORTED_STATISTICS, *result_columns
    )


def drop_rejected(docs: DataFrame, rules: Sequence[Rule]) -> DataFrame:
    """Return the rows that ``evaluate_quality`` marks as ``kept``, with all their columns unchanged."""
    rules = [*BASE_RULES, *rules]
    features_df = _compute_features(
        docs, [struct("*").alias("row")], _get_required_features(rules), ["n_words"]
    )
    return features_df.filter(first_matching_rule(rules).isNull()).select("row.*")
