"""Decision lists learned by sequential covering with reduced-error pruning (Fürnkranz and Widmer, 1994).

Each rule is grown on two thirds of the examples, one threshold at a time, and pruned on the remaining third.
The examples it covers are then removed. Every step is a Spark aggregation; only counts reach the driver.
"""

from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import reduce
from itertools import groupby, pairwise
from math import log2
from operator import and_

from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, floor, lit, struct, when

# Log-scale bins space candidate thresholds about 4% apart, which bounds the histogram size.
BINS_PER_DOUBLING = 16


@dataclass(frozen=True, order=True)
class Condition:
    feature: str
    above: bool
    threshold: float

    def __str__(self) -> str:
        return f"{self.feature} {'>' if self.above else '<='} {self.threshold:.4g}"

    def holds(self) -> Column:
        return (
            col(self.feature) > self.threshold
            if self.above
            else col(self.feature) <= self.threshold
        )


Rule = tuple[Condition, ...]


def rule_matches(rule: Rule) -> Column:
    return reduce(and_, (condition.holds() for condition in rule), lit(True))


def first_matching_rule(rules: Sequence[Rule]) -> Column:
    """Build a ``CASE WHEN`` expression returning the first matching rule as a string, or null if none matches."""
    case_expr = when(lit(False), lit(""))
    for rule in rules:
        case_expr = case_expr.when(rule_matches(rule), " and ".join(map(str, rule)))
    return case_expr


def _build_histogram(examples: DataFrame, features: Sequence[str]) -> list[Row]:
    values = examples.unpivot("positive", list(features), "feature", "value")
    bins = values.groupBy("feature", floor(F.log2("value") * BINS_PER_DOUBLING)).agg(
        F.min("value").alias("low"),
        F.max("value").alias("high"),
        count_if("positive").alias("positives"),
        count("*").alias("rows"),
    )
    return sorted(bins.collect(), key=lambda row: (row.feature, row.low))


def _iter_candidate_splits(
    histogram: list[Row],
) -> Iterator[tuple[float, float, Condition, bool]]:
    """Yield each split's information gain, relative margin, condition, and whether it matches only positives."""
    for feature, group in groupby(histogram, lambda row: row.feature):
        bins = list(group)
        total_positives = sum(row.positives for row in bins)
        total_rows = sum(row.rows for row in bins)
        positives_below = rows_below = 0
        for lower, upper in pairwise(bins):
            positives_below += lower.positives
            rows_below += lower.rows
            for above, positives, rows in (
                (False, positives_below, rows_below),
                (True, total_positives - positives_below, total_rows - rows_below),
            ):
                if positives * total_rows > total_positives * rows:
                    gain = positives * log2(
                        positives * total_rows / (total_positives * rows)
                    )
                    condition = Condition(feature, above, (lower.high + upper.low) / 2)
                    yield gain, 1 - lower.high / upper.low, condition, positives == rows


def _grow_rule(
    examples: DataFrame, features: Sequence[str], max_conditions: int
) -> Rule:
    rule, is_pure = (), False
    while not is_pure and len(rule) < max_conditions:
        best = max(
            _iter_candidate_splits(
                _build_histogram(examples.filter(rule_matches(rule)), features)
            ),
            default=None,
        )
        if best is None:
            break
        *_, condition, is_pure = best
        rule += (condition,)
    return rule


def _prune_rule(
    examples: DataFrame, rule: Rule, min_precision: float, min_support: int
) -> Rule:
    """Return the prefix of ``rule`` with the lowest held-out error, subject to minimum overall precision and support."""
    positive = col("positive")
    held_out = col("held_out")
    prefixes = [rule[:length] for length in range(1, len(rule) + 1)]
    metrics = [
        struct(
            count_if(rule_matches(prefix) & positive).alias("positives"),
            count_if(rule_matches(prefix)).alias("rows"),
            F.sum(
                when(
                    rule_matches(prefix) & held_out, 2 * positive.cast("int") - 1
                ).otherwise(0)
            ).alias("worth"),
        )
        for prefix in prefixes
    ]
    scores = {
        prefix: stats.worth
        for prefix, stats in zip(prefixes, examples.select(metrics).first())
        if stats.worth >= 0
        and stats.positives >= max(min_support, min_precision * stats.rows)
    }
    return max(scores, key=scores.get, default=())


def learn_rules(
    examples: DataFrame,
    features: Sequence[str],
    max_rules: int = 12,
    max_conditions: int = 4,
    min_precision: float = 0.8,
    min_support: int = 3,
) -> list[Rule]:
    """Learn an ordered list of rules covering the ``positive`` examples, using ``held_out`` examples for pruning.

    ``features`` must name non-negative numeric columns. Training stops at the first rule that covers fewer than
    ``min_support`` positives or has precision below ``min_precision``. Returns no rules if either class is missing.
    """
    rules: list[Rule] = []
    while len(rules) < max_rules:
        unpruned_rule = _grow_rule(
            examples.filter(~col("held_out")), features, max_conditions
        )
        rule = unpruned_rule and _prune_rule(
            examples, unpruned_rule, min_precision, min_support
        )
        if not rule:
            break
        rules.append(rule)
        examples = examples.filter(~rule_matches(rule))
    return rules
