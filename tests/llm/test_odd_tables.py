"""Test each pipeline stage on uncleaned edge-case rows, and each query on mostly null tables."""

import random

import pytest
from tests.llm import corpus
from tickbars.llm import queries

SMALLEST, GREATEST = -(2**63), 2**63 - 1
COPIED, REPEATED, NAMELESS, LONG = (
    corpus.generate_text(random.Random(num_words), num_words)
    for num_words in (100, 101, 102, 30_000)
)
PROSE_ROWS = [
    (SMALLEST, COPIED),
    (GREATEST, COPIED),
    (1, REPEATED),
    (1, REPEATED),
    (None, NAMELESS),
    (2, LONG),
]
EDGE_CASE_ROWS = [
    *PROSE_ROWS,
    *enumerate(corpus.EDGE_CASE_TEXTS, start=10),
    (None, None),
]


@pytest.fixture(scope="module")
def bare_dir(spark, tmp_path_factory):
    """Write each table with two rows: one with only the ID set, and one that is entirely null."""
    data_dir = tmp_path_factory.mktemp("bare")
    for name, schema in {
        "documents": "doc_id long, text string, lang string",
        "labels": "doc_id long, quality int, toxic int",
        "embeddings": "vec_id long, embedding array<float>, label int",
    }.items():
        spark.createDataFrame(
            [(1, None, None), (None, None, None)], schema
        ).write.parquet(f"{data_dir}/{name}.parquet")
    return str(data_dir)


@pytest.fixture
def odd_docs(spark):
    docs = corpus.with_conflicting_columns(corpus.documents(spark, EDGE_CASE_ROWS))
    return docs.selectExpr(
        "*", "string(null) AS lang", "bigint(null) AS n_chars", "map('a', 1) AS ids"
    )


@pytest.mark.parametrize(
    ("query", "expected"),
    [
        (queries.near_duplicate_groups, {"n_shingles": 0, "component_id": 1}),
        (queries.importance_sample, {"log_weight": None, "kept": False}),
        (queries.embedding_duplicates, {"n_links": 0, "component_id": 1, "kept": True}),
        (queries.sampled_segmentations, {"piece_ids": None, "lossless": True}),
        (queries.document_languages, {"lang_pred": "und", "score": 0}),
        (queries.repeated_passages, {"n_words": 0, "n_removed": 0}),
        (queries.toxicity_scores, {"toxic": False, "toxic_score": 0}),
        (queries.document_shards, {"size": 1, "text_crc32": 0, "slot": 0}),
        (
            queries.quality_rule_verdicts,
            {"n_words": 0, "base_failed": True, "kept": False},
        ),
        (queries.packed_pieces, {"start": 0, "length": 1, "doc_tokens": 1}),
    ],
)
def test_query_returns_result_for_id_only_row(spark, bare_dir, query, expected):
    (row,) = [row for row in query(spark, bare_dir).collect() if row[0] == 1]
    assert {name: row[name] for name in expected} == expected
