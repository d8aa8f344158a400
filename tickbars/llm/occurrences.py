"""Find text spans, identified by a hash key, that occur more than once in a corpus.

A corpus has about as many span occurrences as words, so they are shuffled as one row of packed arrays per
slice and bucket. The number of buckets grows with the input. Each slice first resolves its duplicates map-side
and sends only its earliest occurrence of a key to that key's bucket, so hot keys do not cause skew.

With millions of buckets, such rows would hold one occurrence each, and a bucket would receive a hot key from
millions of slices. Buckets are therefore grouped into at most ``FAN_OUT`` blocks. If a block has several buckets
(lanes), the shuffle has two stages: a slice sends all its data for the block to one lane, which resolves duplicates
again and forwards the remaining occurrences to their target lanes.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable
from math import ceil
from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, GroupedData

from tickbars.llm.arrays import hash_combine, from_binary, run_offsets, to_binary
from tickbars.llm.words import map_texts
from tickbars.session import get_shuffle_partitions

BUCKET_SIZE = 1_000_000
FAN_OUT = 8192
PACKED = {
    "name": np.uint64,
    "doc_id": np.int64,
    "start": np.int32,
    "count": np.int32,
    "state": np.int8,
}
RELAYED = PACKED | {"lane": np.int32}
# Occurrence states: unique so far, the earliest of several, a later duplicate, or a duplicate row of the earliest.
ALONE, EARLIEST, LATER, REPEATED_ROW = range(4)


class Occurrences(NamedTuple):
    """Parallel arrays of spans: ``name`` is the hash key of the ``count`` positions from ``start`` in a document.

    ``route`` is a second hash of the same content that selects the bucket. Keys are only compared within a
    bucket, so hash collisions do not become more likely as the corpus grows.
    """

    name: np.ndarray
    route: np.ndarray
    doc_id: np.ndarray
    start: np.ndarray
    count: np.ndarray

    def followed_by(self, other: Occurrences) -> Occurrences:
        return Occurrences(*map(np.concatenate, zip(self, other)))


def _compute_states(
    name: np.ndarray, doc_id: np.ndarray, start: np.ndarray
) -> np.ndarray:
    codes = pd.factorize(name)[0]
    duplicates = np.flatnonzero(np.bincount(codes)[codes] > 1)
    duplicates = duplicates[
        np.lexsort((start[duplicates], doc_id[duplicates], codes[duplicates]))
    ]
    group_offsets = run_offsets(codes[duplicates])
    earliest = np.repeat(duplicates[group_offsets[:-1]], np.diff(group_offsets))
    same_position = (doc_id[duplicates] == doc_id[earliest]) & (
        start[duplicates] == start[earliest]
    )
    states = np.full(len(name), ALONE, np.int8)
    states[duplicates] = np.where(same_position, REPEATED_ROW, LATER)
    states[earliest] = EARLIEST
    return states


def _build_packed_schema(columns: Iterable[str]) -> str:
    return ", ".join(["bucket int", *(f"{name} binary" for name in columns)])


def _pack(columns: dict, dtypes: dict, bucket: np.ndarray) -> dict:
    order = np.argsort(bucket, kind="stable")
    order = order[columns["state"][order] != REPEATED_ROW]
    offsets = run_offsets(bucket[order])
    packed = {
        col: to_binary(offsets, columns[col].astype(dtype, copy=False)[order])
        for col, dtype in dtypes.items()
    }
    return {"bucket": bucket[order[offsets[:-1]]].astype(np.int32)} | packed


def _pack_for_shuffle(spans: Occurrences, blocks: int, lanes: int) -> dict:
    columns = spans._asdict() | {
        "state": _compute_states(spans.name, spans.doc_id, spans.start)
    }
    is_resolved = columns["state"] == LATER
    route = spans.route.copy()
    route[is_resolved] = hash_combine(
        spans.doc_id[is_resolved], spans.start[is_resolved] >> 12
    )
    bucket = (route % np.uint64(blocks * lanes)).astype(
        np.min_scalar_type(blocks * lanes)
    )
    if lanes == 1:
        return _pack(columns, PACKED, bucket)
    target_lane = bucket % lanes
    relay_lane = (hash_combine(spans.doc_id[:1], lanes) % lanes).astype(bucket.dtype)
    return _pack(
        columns | {"lane": target_lane}, RELAYED, bucket - target_lane + relay_lane
    )


def _resolve_states(rows: pa.Table, dtypes: dict) -> dict:
    """Unpack the occurrences in ``rows`` and update each ``state`` to reflect duplicates across all the rows."""
    columns = {name: from_binary(rows[name], dtype) for name, dtype in dtypes.items()}
    previous = columns["state"]
    computed = _compute_states(columns["name"], columns["doc_id"], columns["start"])
    return columns | {
        "state": np.where(previous == LATER, LATER, np.maximum(previous, computed))
    }


def _relay(rows: pa.Table, lanes: int) -> pa.Table:
    columns = _resolve_states(rows, RELAYED)
    relay_bucket = rows["bucket"][0].as_py()
    bucket = np.where(
        columns["state"] == LATER,
        relay_bucket,
        relay_bucket - relay_bucket % lanes + columns["lane"],
    )
    return pa.table(_pack(columns, PACKED, bucket))


def _find_duplicates_in_bucket(rows: pa.Table) -> pa.Table:
    columns = _resolve_states(rows, PACKED)
    is_later = columns["state"] == LATER
    occurrences = pa.table(
        {name: columns[name] for name in ("doc_id", "start", "count")}
        | {"later": is_later}
    )
    return occurrences.filter(is_later | (columns["state"] == EARLIEST))


def find_duplicate_occurrences(
    texts: DataFrame,
    extract: Callable[[pa.RecordBatch], Occurrences],
    expected_count: int,
) -> DataFrame:
    """Find occurrences whose key also occurs elsewhere. ``expected_count`` estimates the total number extracted.

    Returns ``doc_id``, ``start``, ``count`` and ``later``, which is false only for a key's earliest occurrence by
    document id and start. Ids must not be null. A retried task must produce the same slices, so ``texts`` must be
    read from files or sorted within its partitions.
    """
    num_partitions = get_shuffle_partitions(texts.sparkSession)
    num_buckets = num_partitions * max(
        1, ceil(expected_count / BUCKET_SIZE / num_partitions)
    )
    lanes = ceil(num_buckets / FAN_OUT)
    blocks = ceil(num_buckets / lanes)

    def group_by_bucket(rows: DataFrame) -> GroupedData:
        # Hash partitioning so few buckets would skew the load across tasks, so assign them round-robin.
        return rows.repartitionById(num_partitions, "bucket").groupBy("bucket")

    shuffle_schema = _build_packed_schema(PACKED if lanes == 1 else RELAYED)
    rows = map_texts(
        texts,
        lambda batch: _pack_for_shuffle(extract(batch), blocks, lanes),
        shuffle_schema,
    )
    if lanes > 1:
        rows = group_by_bucket(rows).applyInArrow(
            lambda table: _relay(table, lanes), _build_packed_schema(PACKED)
        )
    return group_by_bucket(rows).applyInArrow(
        _find_duplicates_in_bucket, "doc_id long, start int, count int, later boolean"
    )
