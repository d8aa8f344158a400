"""Helpers for building small test corpora. All words and documents are synthetic."""

import random
from collections import defaultdict
from collections.abc import Iterable

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import lit

SYLLABLES = (
    "ba",
    "do",
    "fe",
    "gu",
    "hi",
    "ka",
    "lo",
    "me",
    "nu",
    "pi",
    "ra",
    "so",
    "te",
    "vu",
    "wa",
    "zi",
)
EDGE_CASE_TEXTS = (
    None,
    "",
    " \t\r\n\x0b\x0c ",
    "one",
    "\x00     ▁ 🙂 é İ 漢字",
    "!!! 123",
    "x" * 3000,
)
# Column names that operators use internally, plus one that needs quoting.
CONFLICTING_COLUMNS = (
    *(
        "node",
        "root",
        "row",
        "rest",
        "cut",
        "key",
        "position",
        "rank",
        "group",
        "piece",
        "first",
        "count",
        "size",
    ),
    *(
        "sha",
        "digest",
        "repeats",
        "kept",
        "quality",
        "n_words",
        "log_weight",
        "priority",
        "labels",
        "with.dot",
    ),
)


def generate_words(
    rng: random.Random, num_words: int, syllables: tuple[str, ...] = SYLLABLES
) -> list[str]:
    return [
        "".join(rng.choices(syllables, k=rng.randint(1, 3))) for _ in range(num_words)
    ]


def generate_text(
    rng: random.Random, num_words: int, syllables: tuple[str, ...] = SYLLABLES
) -> str:
    return " ".join(generate_words(rng, num_words, syllables))


def split_words(text: str | None) -> list[bytes]:
    return (text or "").encode().split()


def documents(
    spark, rows: Iterable[tuple[int | None, str | None]], partitions: int = 3
) -> DataFrame:
    schema = pa.schema({"doc_id": pa.int64(), "text": pa.string()})
    table = pa.Table.from_pylist([dict(zip(schema.names, row)) for row in rows], schema)
    return spark.createDataFrame(table).repartition(partitions)


def labels(spark, **columns: dict[int, int | None]) -> DataFrame:
    doc_ids = sorted({doc_id for column in columns.values() for doc_id in column})
    label_arrays = {
        name: pa.array([column.get(doc_id) for doc_id in doc_ids], pa.int32())
        for name, column in columns.items()
    }
    return spark.createDataFrame(
        pa.table({"doc_id": pa.array(doc_ids, pa.int64()), **label_arrays})
    )


def with_conflicting_columns(df: DataFrame) -> DataFrame:
    return df.select("*", *[lit("mine").alias(name) for name in CONFLICTING_COLUMNS])


def reference_connected_components(
    nodes: Iterable[int], edges: Iterable[tuple[int, int]]
) -> dict[int, int]:
    neighbours = defaultdict(set)
    for src, dst in edges:
        neighbours[src].add(dst)
        neighbours[dst].add(src)
    roots = {}
    for root in sorted(nodes):
        stack = [root]
        while stack:
            if (node := stack.pop()) not in roots:
                roots[node] = root
                stack.extend(neighbours[node])
    return roots
