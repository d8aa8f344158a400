from collections import Counter, defaultdict
from math import ceil

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.llm import corpus
from tickbars.llm import sharding
from tickbars.llm.sharding import (
    RING_POSITIONS,
    assign_shards,
    build_ring,
    compute_shard_capacities,
    route_keys,
    write_shards,
)


def places(df, num_shards, **options):
    return {
        row.doc_id: (row.shard, row.slot)
        for row in assign_shards(df, num_shards, **options).collect()
    }


@pytest.mark.parametrize("count", [0, 5, 2000])
def test_shards_are_balanced_and_slots_are_contiguous(spark, monkeypatch, count):
    monkeypatch.setattr(sharding, "LANE_ROWS", 100)
    # Skewed input: a third of the rows share one key, and some keys are null.
    rows = [
        (7 if n % 3 == 0 else None if n % 50 == 1 else n, str(n % 9))
        for n in range(count)
    ]
    docs_df = corpus.with_conflicting_columns(corpus.documents(spark, rows)).selectExpr(
        "*", "'old' AS shard"
    )
    actual = assign_shards(docs_df, 16).collect()
    slots_by_shard = defaultdict(list)
    for row in actual:
        slots_by_shard[row.shard].append(row.slot)
    assert Counter(
        (row.doc_id, row.text)
        for row in actual
        if row["with.dot"] == row.rank == "mine"
    ) == Counter(rows)
    assert all(
        sorted(slots) == list(range(len(slots))) for slots in slots_by_shard.values()
    )
    assert {len(slots_by_shard[shard]) for shard in range(16)} <= {
        count // 16,
        ceil(count / 16),
    }


def test_adding_a_shard_reassigns_few_rows_and_repartitioning_reassigns_none(spark):
    docs_df = spark.range(8000).toDF("doc_id")
    before = places(docs_df, 16, slack=0.05)
    after = places(docs_df, 17, slack=0.05)
    assert places(docs_df.repartition(5), 16, slack=0.05) == before
    assert max(Counter(shard for shard, _ in before.values()).values()) <= 525
    assert (
        sum(before[doc_id][0] != after[doc_id][0] for doc_id in before)
        < 1.5 * 8000 / 17
    )


@settings(deadline=None)
@given(
    st.lists(st.integers(0, RING_POSITIONS - 1), max_size=60),
    st.integers(1, 5),
    st.sampled_from([0, 0.3]),
)
def test_aggregated_routing_matches_per_key_routing(keys, num_shards, slack):
    ring = build_ring(num_shards, 3, seed=0)
    capacities = compute_shard_capacities(len(keys), num_shards, slack)
    routes = route_keys(Counter(keys), ring, capacities).to_pylist()
    candidates = sorted(
        ((node - key) % RING_POSITIONS, key, index, shard)
        for index, key in enumerate(keys)
        for node, shard in ring
    )
    assignments = {}
    for _, key, index, shard in candidates:
        if index not in assignments and capacities[shard]:
            assignments[index] = key, shard
            capacities[shard] -= 1
    routed_counts = {
        (route["position"], route["shard"]): route["last_rank"]
        - route["first_rank"]
        + 1
        for route in routes
    }
    assert routed_counts == Counter(assignments.values())


def test_output_is_partitioned_by_shard(spark, tmp_path):
    assigned_df = assign_shards(spark.range(100).toDF("doc_id"), 4)
    write_shards(assigned_df, str(tmp_path / "shards"))
    written_df = spark.read.parquet(str(tmp_path / "shards" / "shard=2"))
    assert sorted(written_df.collect()) == sorted(
        assigned_df.filter("shard = 2").drop("shard").collect()
    )
