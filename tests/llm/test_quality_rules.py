import random
import re
from collections import Counter

from tests.llm import corpus
from tickbars.llm.decision_list import first_matching_rule, learn_rules
from tickbars.llm.quality_rules import (
    drop_rejected,
    evaluate_quality,
    learn_quality_rules,
)

STATISTICS = (
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
    "base_failed",
)


def brute_force_statistics(text):
    words = corpus.split_words(text)
    lines = [line for line in (text or "").split("\n") if corpus.split_words(line)]
    trigrams = list(zip(words, words[1:], words[2:]))
    counts = Counter(trigrams)
    repeated_positions = {
        start + offset
        for start, trigram in enumerate(trigrams)
        if counts[trigram] > 1
        for offset in range(3)
    }
    return (
        len(words),
        sum(len(word.decode()) for word in words),
        len(re.findall(r"[#*$%&|<>]", text or "")),
        len(lines) - len(set(lines)),
        len(repeated_positions),
        len(words) < 50 or 100 * len(repeated_positions) > 50 * len(words),
    )


def test_statistics_match_brute_force(spark):
    rng = random.Random(17)
    unique_words = [f"w{i}" for i in range(200)]
    texts = [
        *corpus.EDGE_CASE_TEXTS,
        *[
            "a a a",
            "a a a a",
            "ab c d a bc d",
            "x\n\n \n \nx\r\nx\n",
            "<a> & b|c 100% *#$",
        ],
        *[" ".join(unique_words[:count]) for count in (49, 50)],
        # Repeated-word ratios exactly at and just above the 50% threshold.
        *[" ".join(unique_words[:count] + unique_words[:25]) for count in (75, 74)],
        *[
            "".join(
                rng.choices(
                    ["a", "b", "é", " ", " ", "\n", "\x0b", "#"], k=rng.randint(1, 400)
                )
            )
            for _ in range(80)
        ],
        f"{corpus.generate_text(rng, 25_000)}\n" * 2,
    ]
    rows = [*enumerate(texts), (None, texts[10]), (10, texts[10])]
    actual = evaluate_quality(
        corpus.with_conflicting_columns(corpus.documents(spark, rows)), []
    ).collect()
    assert Counter(
        (row.doc_id, *(row[name] for name in STATISTICS)) for row in actual
    ) == Counter((doc_id, *brute_force_statistics(text)) for doc_id, text in rows)
    assert all(row.kept != row.base_failed for row in actual)


def test_learned_rules_reject_held_out_low_quality_docs_without_udf_or_shuffle(spark):
    rng = random.Random(18)
    # Two kinds of synthetic low-quality text that pass the base rules.
    corruptions = {0: str.upper, 1: lambda text: text.replace(" ", "## ")}
    texts = [
        corruptions.get(doc_id % 8, str)(
            corpus.generate_text(rng, rng.randint(60, 200))
        )
        for doc_id in range(400)
    ]
    quality_labels = {doc_id: int(doc_id % 8 > 1) for doc_id in range(240)} | {
        2: 0,
        3: None,
    }
    docs_df = corpus.with_conflicting_columns(
        corpus.documents(spark, [*enumerate(texts), (400, None), (401, "short")])
    )
    rules = learn_quality_rules(docs_df, corpus.labels(spark, quality=quality_labels))

    filtered_df = drop_rejected(docs_df, rules)
    assert [len(rule) for rule in rules] == [1, 1]
    assert filtered_df.columns == docs_df.columns
    assert sorted(row.doc_id for row in filtered_df.collect()) == [
        doc_id for doc_id in range(400) if doc_id % 8 > 1
    ]
    minimal_df = spark.range(1).selectExpr("id AS doc_id", "string(id) AS text")
    plan = (
        drop_rejected(minimal_df, rules)._jdf.queryExecution().executedPlan().toString()
    )
    assert not re.search("Python|Arrow|Exchange", plan)
    assert plan.count("arrays_zip") == 1


def test_learn_rules_finds_conjunction_and_prunes_noise(spark):
    rng = random.Random(19)
    points = [(rng.random(), rng.random(), rng.random()) for _ in range(1500)]
    rows = [
        (x, y, z, (x > 0.5 and y <= 0.4) != (rng.random() < 0.03), rng.random() < 1 / 3)
        for x, y, z in points
    ]
    examples_df = spark.createDataFrame(
        rows, "x double, y double, z double, positive boolean, held_out boolean"
    ).cache()
    rules = learn_rules(examples_df, ["x", "y", "z"])
    assert {(condition.feature, condition.above) for condition in rules[0]} == {
        ("x", True),
        ("y", False),
    }
    misclassified_df = examples_df.withColumn(
        "rule", first_matching_rule(rules)
    ).filter("isnotnull(rule) != (x > 0.5 AND y <= 0.4)")
    assert misclassified_df.count() < 20
    examples_df.unpersist()


def test_empty_input_returns_no_rules_or_rows(spark):
    docs_df = corpus.documents(spark, [])
    assert learn_quality_rules(docs_df, corpus.labels(spark, quality={})) == []
    assert evaluate_quality(docs_df, []).collect() == []
