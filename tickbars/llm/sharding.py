"""Consistent hashing with bounded loads (Mirrokni, Thorup and Zadimoghaddam, 2018).

Keys and the shards' virtual nodes are hashed onto one ring. Each key is assigned to the next node clockwise
whose shard has spare capacity. The ring has a fixed number of positions, so Spark counts the keys per position,
the driver computes routes from those counts, and a join assigns each row its shard and slot.
"""

import heapq
from bisect import bisect_left
from math import ceil

import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    lit,
    pmod,
    row_number,
    struct,
    xxhash64,
    zeroifnull,
)

RING_POSITIONS = 1 << 16
# Positions with more rows than this (e.g. from a hot key) are salted into several buckets, or lanes, for ranking.
LANE_ROWS = 1_000_000
# A route maps ranks ``first_rank`` to ``last_rank`` at a position to a shard's slots, starting at ``first_slot``.
ROUTE = pa.schema(
    dict.fromkeys(
        ("position", "first_rank", "last_rank", "shard", "first_slot"), pa.int64()
    )
)
LANES = pa.schema(dict.fromkeys(("position", "lanes"), pa.int64()))


def build_ring(num_shards: int, virtual_nodes: int, seed: int) -> list[tuple[int, int]]:
    """Return each virtual node's (position, shard) in ring order. Adding a shard does not move existing nodes."""
    return sorted(
        (
            xxhash.xxh64_intdigest(f"{shard}/{node}".encode(), seed) % RING_POSITIONS,
            shard,
        )
        for shard in range(num_shards)
        for node in range(virtual_nodes)
    )


def compute_shard_capacities(total: int, num_shards: int, slack: float) -> list[int]:
    """Split a capacity of ``1 + slack`` times ``total`` rows so that shard capacities differ by at most one."""
    base_capacity, remainder = divmod(total + ceil(total * slack), num_shards)
    return [base_capacity + (shard < remainder) for shard in range(num_shards)]


def route_keys(
    position_counts: dict[int, int], ring: list[tuple[int, int]], capacity: list[int]
) -> pa.Table:
    """Route each position's keys clockwise to shards with spare capacity, prioritizing the shortest ring distance."""

    def make_heap_entry(
        position: int, node: int, num_assigned: int
    ) -> tuple[int, int, int, int]:
        wraparounds, index = divmod(node, len(ring))
        return (
            wraparounds * RING_POSITIONS + ring[index][0] - position,
            position,
            node,
            num_assigned,
        )

    heap = sorted(
        make_heap_entry(position, bisect_left(ring, (position, 0)), 0)
        for position in position_counts
    )
    load = [0] * len(capacity)
    routes = []
    while heap:
        _, position, node, num_assigned = heapq.heappop(heap)
        shard = ring[node % len(ring)][1]
        route_size = min(
            position_counts[position] - num_assigned, capacity[shard] - load[shard]
        )
        if route_size:
            routes.append(
                dict(
                    zip(
                        ROUTE.names,
                        (
                            position,
                            num_assigned,
                            num_assigned + route_size - 1,
                            shard,
                            load[shard],
                        ),
                    )
                )
            )
            load[shard] += route_size
        if num_assigned + route_size < position_counts[position]:
            heapq.heappush(
                heap, make_heap_entry(position, node + 1, num_assigned + route_size)
            )
    return pa.Table.from_pylist(routes, ROUTE)


def _with_position_rank(
    hashed_df: DataFrame, position_counts: dict[int, int]
) -> DataFrame:
    """Add a zero-based ``rank`` within each ``position``, salting hot positions to reduce skew."""
    lane_counts = [
        {"position": position, "lanes": ceil(count / LANE_ROWS)}
        for position, count in position_counts.items()
        if count > LANE_ROWS
    ]
    hot_positions_df = broadcast(
        hashed_df.sparkSession.createDataFrame(pa.Table.from_pylist(lane_counts, LANES))
    )
    row_hash = xxhash64(col("row").cast("string"))
    lane_keys = ["position", "lane"]
    salted_df = hashed_df.join(hot_positions_df, "position", "left").withColumn(
        "lane", zeroifnull(pmod(row_hash, col("lanes")))
    )
    lane_sizes_df = salted_df.filter(col("lanes") > 1).groupBy(lane_keys).count()
    lane_offset = F.sum("count").over(
        Window.partitionBy("position").orderBy("lane")
    ) - col("count")
    rank = (
        zeroifnull("earlier")
        + row_number().over(Window.partitionBy(lane_keys).orderBy("key", row_hash))
        - 1
    )
    return salted_df.join(
        lane_sizes_df.select(*lane_keys, lane_offset.alias("earlier")),
        lane_keys,
        "left",
    ).withColumn("rank", rank)


def assign_shards(
    rows: DataFrame,
    shards: int,
    key: str = "doc_id",
    slack: float = 0.0,
    virtual_nodes: int = 256,
    seed: int = 0,
) -> DataFrame:
    """Add ``shard`` and a contiguous, zero-based ``slot`` within each shard, replacing any columns with those names.

    No shard gets more than ``1 + slack`` times its share of the rows, rounded up; without slack, row counts
    differ by at most one. More slack means fewer rows are reassigned when shards or rows are added. Null keys are
    treated like any other key, and rows with duplicate keys each get their own slot. Empty input gives empty output.
    """
    if shards < 1 or virtual_nodes < 1 or slack < 0:
        raise ValueError(
            "shards and virtual_nodes must be positive, and slack must not be negative"
        )
    rows = rows.drop("shard", "slot")
    position = pmod(xxhash64(lit(seed), key), lit(RING_POSITIONS))
    hashed_df = rows.select(
        position.alias("position"), col(key).alias("key"), struct("*").alias("row")
    )
    position_counts = dict(hashed_df.groupBy("position").count().collect())
    capacity = compute_shard_capacities(sum(position_counts.values()), shards, slack)
    routes_df = rows.sparkSession.createDataFrame(
        route_keys(position_counts, build_ring(shards, virtual_nodes, seed), capacity)
    )
    return (
        _with_position_rank(hashed_df, position_counts)
        # Each route exhausts a position or fills a shard, so at most RING_POSITIONS + shards rows are broadcast.
        .join(broadcast(routes_df), "position")
        .filter(col("rank").between(col("first_rank"), col("last_rank")))
        .select(
            "row.*",
            col("shard").cast("int"),
            (col("first_slot") + col("rank") - col("first_rank")).alias("slot"),
        )
    )


def write_shards(sharded_df: DataFrame, path: str) -> None:
    """Write a new Parquet dataset partitioned by shard. A shard can span many tasks; its files are in slot order."""
    sorted_df = sharded_df.repartitionByRange("shard", "slot").sortWithinPartitions(
        "shard", "slot"
    )
    sorted_df.write.partitionBy("shard").parquet(path)
