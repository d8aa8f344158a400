"""Batch rows into compressed packs so that a stream-stream join stores one state entry for many rows.

The state store's per-entry memory and time overhead far exceeds the cost of a row's few values. A streaming query
cannot aggregate only its current micro-batch, so rows are packed with Arrow within each task after the shuffle.
"""

from collections.abc import Callable, Iterable, Iterator, Sequence
from itertools import pairwise

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import BinaryType, StructType

from tickbars.schemas import LONG, build_schema

# Approximate number of bytes a task packs or joins at a time, regardless of partition size.
CHUNK_BYTES = 32 * 2**20
# Rows with duplicate keys are distributed round-robin over this many packs to keep each pair's join output small.
COPY_SPREAD = 64

# ``size`` is the uncompressed size of ``data``; ``copies`` is the maximum number of rows with the same key.
_PACK = build_schema(data=BinaryType(), size=LONG, copies=LONG)


def _chunks(items: Iterable, size: Callable[..., int]) -> Iterator[list]:
    chunk, total_bytes = [], 0
    for item in items:
        chunk.append(item)
        total_bytes += size(item)
        if total_bytes >= CHUNK_BYTES:
            yield chunk
            chunk, total_bytes = [], 0
    if chunk:
        yield chunk


def _pack(rows: pa.RecordBatch, copies: int) -> dict:
    # Byte shuffle: longs with similar values share their high bytes, which compress well when stored contiguously.
    shuffled_bytes = (
        np.frombuffer(rows.serialize(), np.uint8).reshape(-1, 8).T.tobytes()
    )
    return {
        "data": pa.compress(shuffled_bytes, "zstd", asbytes=True),
        "size": len(shuffled_bytes),
        "copies": copies,
    }


def _unpack(packs: Sequence[dict], layout: pa.Schema) -> pa.Table:
    """Deserialize ``packs`` into one table, adding each row's pack index as ``_pair``."""
    shuffled_buffers = (
        np.frombuffer(pa.decompress(pack["data"], pack["size"], "zstd"), np.uint8)
        for pack in packs
    )
    batches = [
        pa.ipc.read_record_batch(buffer.reshape(8, -1).T.tobytes(), layout)
        for buffer in shuffled_buffers
    ]
    pack_indices = np.repeat(
        np.arange(len(batches)), [batch.num_rows for batch in batches]
    )
    return (
        pa.Table.from_batches(batches)
        .combine_chunks()
        .append_column("_pair", pa.array(pack_indices))
    )


def _estimate_join_bytes(pair: tuple[dict, dict]) -> int:
    """Estimate the maximum output size, in bytes, of joining two packs."""
    left, right = pair
    return (left["size"] + right["size"]) * min(left["copies"], right["copies"])


def _sort_into_packs(
    rows: pa.Table, group_by: Sequence[str], key: Sequence[str]
) -> tuple[pa.Table, np.ndarray, np.ndarray]:
    """Return ``rows`` sorted by pack, along with each pack's start offset and ``copies``."""
    codes = pd.DataFrame(
        {
            name: rows[name].combine_chunks().dictionary_encode().indices
            for name in (*group_by, *key)
        }
    )
    codes["_earlier"], codes["_pack"] = divmod(
        codes.groupby([*group_by, *key], sort=False).cumcount(), COPY_SPREAD
    )
    codes = codes.sort_values([*group_by, "_pack", *key])
    offsets = np.flatnonzero(~codes.duplicated([*group_by, "_pack"]))
    copies = np.maximum.reduceat(codes["_earlier"].to_numpy(), offsets) + 1
    return rows.take(codes.index.to_numpy()).combine_chunks(), offsets, copies


def pack_rows(
    rows: DataFrame, payload_schema: StructType, key: Sequence[str], time: str
) -> DataFrame:
    """Replace the ``payload_schema`` columns with a compressed ``pack`` and its ``first`` and ``last`` ``time`` (a long).

    Every row, including duplicates, is assigned to exactly one pack. Rows are grouped by all non-payload columns.
    The grouping columns, ``key`` and ``time`` must not be null.
    """
    group_by = [name for name in rows.columns if name not in payload_schema.names]
    schema = build_schema(
        rows.select(group_by).schema, first=LONG, last=LONG, pack=_PACK
    )
    payload_arrow_schema = to_arrow_schema(payload_schema)
    output_arrow_schema = to_arrow_schema(schema)

    def pack_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk in _chunks(batches, lambda batch: batch.nbytes):
            table, offsets, copies = _sort_into_packs(
                pa.Table.from_batches(chunk), group_by, key
            )
            (payload,) = (
                table.select(payload_arrow_schema.names)
                .cast(payload_arrow_schema)
                .to_batches()
            )
            slices = (
                payload[start:end]
                for start, end in pairwise([*offsets, payload.num_rows])
            )
            packs = list(map(_pack, slices, copies.tolist()))
            bounds = [
                ufunc.reduceat(payload[time].to_numpy(), offsets)
                for ufunc in (np.minimum, np.maximum)
            ]
            yield from pa.table(
                [*table.select(group_by).take(offsets).columns, *bounds, packs],
                schema=output_arrow_schema,
            ).to_batches()

    return rows.repartition(*group_by).mapInArrow(pack_partition, schema)


def join_packs(
    pairs: DataFrame,
    left_schema: StructType,
    right_schema: StructType,
    key: Sequence[str],
) -> DataFrame:
    """Inner join on ``key`` within each row of ``pairs``, whose two columns are packs of the left and right schemas."""
    schema = StructType(
        [*left_schema, *(field for field in right_schema if field.name not in key)]
    )
    arrow_schemas = to_arrow_schema(left_schema), to_arrow_schema(right_schema)

    def join_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pack_pairs = (
            pair
            for batch in batches
            for pair in zip(batch[0].to_pylist(), batch[1].to_pylist())
        )
        for chunk in _chunks(pack_pairs, _estimate_join_bytes):
            left_table, right_table = map(_unpack, zip(*chunk), arrow_schemas)
            joined = left_table.join(
                right_table, ["_pair", *key], join_type="inner", use_threads=False
            )
            yield from joined.select(schema.names).to_batches()

    return pairs.mapInArrow(join_partition, schema)
