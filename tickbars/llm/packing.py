"""Pack documents into training sequences using first-fit decreasing bin packing.

Only documents longer than a sequence are split. The pieces are hash-partitioned into groups of bounded size,
and each group is packed independently, so a task processes only one group at a time.
"""

from math import ceil

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    col,
    collect_list,
    concat,
    count,
    inline,
    least,
    lit,
    octet_length,
    pmod,
    rpad,
    sequence,
    sort_array,
    struct,
    substring,
    transform,
    xxhash64,
)
from pyspark.sql.types import StructType

from tickbars.llm.tokens import TOKEN

SEQUENCE_LENGTH = 2048
GROUP_TEXT_BYTES = 8 * 1024 * 1024
GROUP_DOCUMENTS = 50_000


class TournamentTree:
    """Tracks the remaining capacity of each bin. Each internal node holds the maximum over its subtree."""

    def __init__(self, num_bins: int, capacity: int):
        self._leaves = 1 << max(num_bins - 1, 0).bit_length()
        self._capacity = capacity
        self._room = [capacity] * (2 * self._leaves)

    def place(self, length: int) -> tuple[int, int]:
        """Place an item in the first bin that fits it. Return the bin index and the item's offset in that bin."""
        remaining, node = self._room, 1
        if length > remaining[node]:
            raise ValueError(
                f"a piece of {length} tokens fits no sequence of {self._capacity}"
            )
        while node < self._leaves:
            node = 2 * node if remaining[2 * node] >= length else 2 * node + 1
        placement = node - self._leaves, self._capacity - remaining[node]
        remaining[node] -= length
        while node := node // 2:
            remaining[node] = max(remaining[2 * node], remaining[2 * node + 1])
        return placement


def split_into_pieces(
    tokens: DataFrame, end_id: int, capacity: int = SEQUENCE_LENGTH
) -> DataFrame:
    """Append ``end_id`` to each row's ``ids`` and split them into pieces of at most ``capacity`` tokens.

    Returns ``doc_id``, ``start``, ``length``, ``doc_tokens`` and the piece's ``ids``. A document without tokens
    yields one piece containing only ``end_id``. Rows with a null or duplicate ``doc_id`` are split like any other.
    """
    terminated = tokens.select(
        "doc_id", concat("ids", lit(np.array(end_id, TOKEN).tobytes())).alias("ids")
    )
    num_tokens = (F.length("ids") / TOKEN.itemsize).cast("long")
    pieces = transform(
        sequence(lit(0), num_tokens - 1, lit(capacity)),
        lambda start: struct(
            start.alias("start"),
            least(num_tokens - start, lit(capacity)).alias("length"),
            num_tokens.alias("doc_tokens"),
            substring(
                "ids",
                (start * TOKEN.itemsize + 1).cast("int"),
                capacity * TOKEN.itemsize,
            ).alias("ids"),
        ),
    )
    return terminated.select("doc_id", inline(pieces))


def estimate_group_count(docs: DataFrame) -> int:
    """Return the number of groups needed to average at most ``GROUP_TEXT_BYTES`` and ``GROUP_DOCUMENTS`` each."""
    total_bytes, num_docs = docs.select(F.sum(octet_length("text")), count("*")).first()
    return max(
        1, ceil((total_bytes or 0) / GROUP_TEXT_BYTES), ceil(num_docs / GROUP_DOCUMENTS)
    )


def pack_pieces(
    pieces: DataFrame, groups: int, capacity: int = SEQUENCE_LENGTH, seed: int = 0
) -> DataFrame:
    """Assign each piece a ``sequence_id`` and a contiguous ``offset`` within it, replacing any such existing columns.

    Pieces of equal ``length`` are placed in order of ``doc_id`` and ``start``. Sequence ids are unique but not
    consecutive. The result depends on ``seed`` and ``groups``, not on how the input is partitioned.
    """
    pieces = pieces.drop("sequence_id", "offset")

    def pack(group: pa.Table) -> pa.Table:
        rows = pa.Table.from_struct_array(group["piece"])
        rows = rows.sort_by(
            [("length", "descending"), ("doc_id", "ascending"), ("start", "ascending")]
        )
        tree = TournamentTree(rows.num_rows, capacity)
        bins, offsets = np.array(
            [tree.place(length) for length in rows["length"].to_pylist()], np.int64
        ).T
        sequence_ids = bins * groups + group["group"][0].as_py()
        return rows.append_column("sequence_id", pa.array(sequence_ids)).append_column(
            "offset", pa.array(offsets)
        )

    group = pmod(xxhash64(lit(seed), "doc_id", "start", "length"), lit(groups))
    schema = (
        StructType(list(pieces.schema.toNullable()))
        .add("sequence_id", "long")
        .add("offset", "long")
    )
    return (
        pieces.select(group.alias("group"), struct("*").alias("piece"))
        .groupBy("group")
        .applyInArrow(pack, schema)
    )


def assemble_sequences(
    packed: DataFrame, pad_id: int, capacity: int = SEQUENCE_LENGTH
) -> DataFrame:
    """Return one row per sequence with ``ids`` padded to ``capacity``, ``n_tokens`` and piece start ``offsets``."""
    sequences = packed.groupBy("sequence_id").agg(
        sort_array(collect_list(struct("offset", "ids"))).alias("pieces"),
        F.sum("length").alias("n_tokens"),
    )
    concatenated = aggregate("pieces.ids", lit(b""), lambda acc, ids: concat(acc, ids))
    padded = rpad(
        concatenated, capacity * TOKEN.itemsize, lit(np.array(pad_id, TOKEN).tobytes())
    )
    return sequences.select(
        "sequence_id",
        padded.alias("ids"),
        "n_tokens",
        col("pieces.offset").alias("offsets"),
    )
