"""Detect near-duplicate embeddings using a robust-pruned graph index over overlapping cluster shards.

1. Deduplicate identical vectors into one node and assign each node to its nearest clusters. Split clusters
   with more than ``shard_size`` nodes into multiple shards.
2. Build a graph per shard, then merge each node's adjacency lists across shards.
3. For each node, search the merged graph within every shard of its clusters, starting from the shard's medoid.
4. Verify candidates in double precision. Tasks return counts and a spanning forest rather than all pairs.
5. Measure recall on a sample against brute-force search. If it is too low, retry with a larger overlap and beam.
"""

from collections.abc import Iterator
from dataclasses import dataclass, replace
from math import ceil

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    arrow_udf,
    avg,
    col,
    collect_list,
    count,
    exists,
    explode,
    flatten,
    forall,
    isnotnull,
    least,
    lit,
    pmod,
    sequence,
    size,
    sort_array,
    struct,
    when,
    xxhash64,
)

from tickbars.llm.arrays import (
    from_lists,
    lengths_to_offsets,
    lengths_to_segment_ids,
    to_lists,
)
from tickbars.llm.components import (
    connected_components,
    collapse_exact_duplicates,
    local_components,
    with_component,
)
from tickbars.llm.sampling import bounded_sample
from tickbars.llm.vector_cells import (
    ROW_BATCH_SIZE,
    Clustering,
    as_matrix,
    normalize_rows,
)
from tickbars.llm.vector_graph import build_graph, paired_dot_products, range_search
from tickbars.workspace import materialize

CLUSTER_KEYS = ["dimensions", "cluster"]
# The search runs in single precision, so accept candidates this far below the threshold to allow for rounding.
ROUNDING_TOLERANCE = 1e-4
MIN_OVERLAP = 4


@dataclass(frozen=True)
class GraphIndexConfig:
    """Graph index settings. Clusters are fit on up to ``sample_size`` vectors, and recall is measured on ``audit_size`` of them.

    ``overlap`` is the number of clusters each vector is assigned to. By default it scales with the input until
    pairs at the similarity threshold share a cluster with probability at least ``min_recall``.
    """

    shard_size: int = 2048
    overlap: int | None = None
    beam: int = 12
    min_recall: float = 0.95
    sample_size: int = 20_000
    audit_size: int = 2_000
    seed: int = 0


def _with_clusters(nodes: DataFrame, clustering: Clustering, overlap: int) -> DataFrame:
    """Add each node's vector length as ``dimensions`` and its ``overlap`` nearest clusters as ``clusters``."""

    @arrow_udf("array<long>")
    def find_nearest_clusters(vectors: pa.Array) -> pa.Array:
        clusters = clustering.nearest(vectors, overlap)
        return to_lists(
            np.arange(len(clusters) + 1) * clusters.shape[1], clusters.ravel()
        )

    return materialize(
        nodes.withColumns(
            {"clusters": find_nearest_clusters("vector"), "dimensions": size("vector")}
        )
    )


def _count_shards(clustered_nodes: DataFrame, shard_size: int) -> DataFrame:
    members = clustered_nodes.withColumn("cluster", explode("clusters"))
    return materialize(
        members.groupBy(CLUSTER_KEYS).agg(
            F.ceil(count("*") / shard_size).alias("shards")
        )
    )


def _assign_shards(clustered_nodes: DataFrame, shard_counts: DataFrame) -> DataFrame:
    """Return one row per node and ``cluster``, with a hash-assigned ``shard`` in ``[0, shards)``."""
    members = clustered_nodes.withColumn("cluster", explode("clusters")).join(
        shard_counts, CLUSTER_KEYS
    )
    return members.withColumn("shard", pmod(xxhash64("node"), col("shards")))


def _build_merged_graph(members: DataFrame, seed: int) -> DataFrame:
    """Build per-shard graphs and merge each node's ``neighbours``. Edges are stored only on the smaller node id."""

    def build_shard_graph(shard: pa.Table) -> pa.Table:
        shard = shard.sort_by("node")
        nodes = shard["node"].to_numpy()
        adjacency = np.triu(
            build_graph(
                normalize_rows(as_matrix(shard["vector"])).astype(np.float32), seed
            )
        )
        neighbours = to_lists(
            lengths_to_offsets(adjacency.sum(axis=1)), nodes[np.nonzero(adjacency)[1]]
        )
        return pa.table({"node": nodes, "neighbours": neighbours})

    shards = members.select(*CLUSTER_KEYS, "shard", "node", "vector").groupBy(
        *CLUSTER_KEYS, "shard"
    )
    adjacency_lists = shards.applyInArrow(
        build_shard_graph, "node long, neighbours array<long>"
    )
    return adjacency_lists.groupBy("node").agg(
        array_distinct(flatten(collect_list("neighbours"))).alias("neighbours")
    )


def _shares_earlier_cluster(table: pa.Table) -> np.ndarray:
    """Flag pairs that share a lower-numbered cluster, so each match is counted only in its first shared cluster."""
    offsets, clusters = from_lists(table["clusters"])
    is_earlier = clusters.to_numpy() < table["cluster"][0].as_py()
    cluster_ids, col_indices = np.unique(
        clusters.to_numpy()[is_earlier], return_inverse=True
    )
    membership = np.zeros((table.num_rows, len(cluster_ids)), np.float32)
    membership[lengths_to_segment_ids(np.diff(offsets))[is_earlier], col_indices] = 1
    return membership @ membership.T > 0


def _search_shard(table: pa.Table, threshold: float, beam_width: int) -> np.ndarray:
    """Query a shard's graph with the nodes of its paired shard, which may be itself. Indexed rows must come first."""
    num_indexed = table.num_rows - pc.sum(table["visiting"]).as_py()
    index_shard, query_shard = table["meeting"][0].as_py()
    queries = np.arange(
        0 if index_shard == query_shard else num_indexed, table.num_rows
    )
    is_match = np.zeros((table.num_rows, table.num_rows), bool)
    if not num_indexed or not len(queries):
        return is_match
    offsets, neighbours = from_lists(table["neighbours"])
    target = pd.Index(table["node"][:num_indexed].to_numpy()).get_indexer(
        neighbours.to_numpy()
    )
    adjacency = np.zeros((num_indexed, num_indexed), bool)
    adjacency[
        lengths_to_segment_ids(np.diff(offsets))[target >= 0], target[target >= 0]
    ] = True
    vectors = as_matrix(table["vector"])
    unit_vectors = normalize_rows(vectors).astype(np.float32)
    is_match[queries, :num_indexed] = range_search(
        unit_vectors,
        adjacency | adjacency.T,
        queries,
        threshold - ROUNDING_TOLERANCE,
        beam_width,
    )

    is_match = np.triu(is_match | is_match.T, 1) & ~_shares_earlier_cluster(table)
    squared_norms = np.einsum("ij,ij->i", vectors, vectors)
    for left in np.flatnonzero(is_match.any(axis=1)):
        right = np.flatnonzero(is_match[left])
        dot_products = paired_dot_products(vectors, np.full_like(right, left), right)
        is_match[left, right] = (
            dot_products / np.sqrt(squared_norms[left] * squared_norms[right])
            >= threshold
        )
    return is_match | is_match.T


def _search(
    clustered_nodes: DataFrame, threshold: float, index: GraphIndexConfig
) -> DataFrame:
    """Return rows of ``node``, a partial count of matches with other nodes' vectors (``links``) and a local ``root``."""

    def search_shard_pair(table: pa.Table) -> pa.Table:
        table = table.sort_by([("visiting", "ascending"), ("node", "ascending")])
        is_match = _search_shard(table, threshold, index.beam)
        nodes = table["node"].to_numpy()
        link_counts = np.einsum("ij,j->i", is_match, table["copies"].to_numpy())
        return pa.table(
            {
                "node": nodes,
                "links": link_counts,
                "root": nodes[local_components(is_match)],
            }
        ).filter(link_counts > 0)

    shard_counts = _count_shards(clustered_nodes, index.shard_size)
    graph = materialize(
        _build_merged_graph(_assign_shards(clustered_nodes, shard_counts), index.seed)
    )
    # Process each shard pair in a cluster once: the higher-numbered shard queries the lower-numbered shard's graph.
    is_query_side = col("partner") < col("shard")
    shard_pairs = (
        _assign_shards(clustered_nodes.join(graph, "node"), shard_counts)
        .withColumn("partner", explode(sequence(lit(0), col("shards") - 1)))
        .withColumns(
            {
                "meeting": sort_array(array("partner", "shard")),
                "visiting": is_query_side,
                "neighbours": when(~is_query_side, col("neighbours")),
            }
        )
    )
    return materialize(
        shard_pairs.groupBy(*CLUSTER_KEYS, "meeting").applyInArrow(
            search_shard_pair, "node long, links long, root long"
        )
    )


def _count_true_links(
    nodes: DataFrame, audit_sample: pa.Table, threshold: float
) -> DataFrame:
    """Count ground-truth matches (``true_links``) per sampled node by brute force, omitting nodes with none."""
    ids = audit_sample["node"].to_numpy()
    dimensions = pc.list_value_length(audit_sample["vector"]).to_numpy()
    queries = normalize_rows(as_matrix(audit_sample["vector"]))

    def count_matches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        link_counts = np.zeros(len(ids), np.int64)
        for batch in batches:
            for block in (
                batch.slice(start, ROW_BATCH_SIZE)
                for start in range(0, len(batch), ROW_BATCH_SIZE)
            ):
                is_match = (
                    queries
                    @ normalize_rows(as_matrix(block["vector"], queries.shape[1])).T
                    >= threshold
                )
                is_match &= ids[:, None] != block["node"].to_numpy()
                is_match &= (
                    dimensions[:, None]
                    == pc.list_value_length(block["vector"]).to_numpy()
                )
                link_counts += np.einsum(
                    "ij,j->i", is_match, block["copies"].to_numpy()
                )
        yield pa.record_batch({"node": ids, "links": link_counts}).filter(
            link_counts > 0
        )

    partial_counts = nodes.mapInArrow(count_matches, "node long, links long")
    return materialize(
        partial_counts.groupBy("node").agg(F.sum("links").alias("true_links"))
    )


def _count_links(matches: DataFrame) -> DataFrame:
    return matches.groupBy("node").agg(F.sum("links").alias("links"))


def _compute_recall(matches: DataFrame, ground_truth: DataFrame) -> float:
    """Return the lower of overall recall and mean per-node recall, so large groups cannot mask misses in small ones."""
    joined = ground_truth.join(_count_links(matches), "node", "left").fillna(0)
    recall = least(
        F.sum("links") / F.sum("true_links"),
        avg(col("links") / col("true_links")),
        lit(1.0),
    )
    return joined.select(recall).first()[0]


def _fit_clusters(
    sample: pa.ChunkedArray, num_nodes: int, threshold: float, index: GraphIndexConfig
) -> tuple[Clustering, GraphIndexConfig]:
    """Fit clusters averaging half a shard each, and return them with a config holding the resolved overlap."""
    overlap = index.overlap or MIN_OVERLAP
    while True:
        num_clusters = (
            ceil(2 * num_nodes * overlap / index.shard_size)
            if num_nodes > index.shard_size
            else 1
        )
        clustering = Clustering.fit(sample, num_clusters)
        if (
            index.overlap
            or clustering.meeting_rate(sample, overlap, threshold) >= index.min_recall
        ):
            return clustering, replace(index, overlap=overlap)
        overlap += overlap // 4


def _search_with_recall_check(
    nodes: DataFrame, threshold: float, index: GraphIndexConfig
) -> tuple[DataFrame, float]:
    sample = bounded_sample(nodes, "node", index.sample_size, index.seed).toArrow()
    if not sample.num_rows:
        return (
            nodes.select(
                "node", col("copies").alias("links"), col("node").alias("root")
            ),
            1.0,
        )
    clustering, index = _fit_clusters(sample["vector"], nodes.count(), threshold, index)
    ground_truth = _count_true_links(
        nodes, sample.slice(0, index.audit_size), threshold
    )
    while True:
        matches = _search(
            _with_clusters(nodes, clustering, index.overlap), threshold, index
        )
        recall = _compute_recall(matches, ground_truth)
        if recall >= index.min_recall or (
            index.overlap >= clustering.size and index.beam >= index.shard_size
        ):
            return matches, recall
        index = replace(index, overlap=2 * index.overlap, beam=2 * index.beam)


def near_duplicate_vectors(
    embeddings: DataFrame, threshold: float = 0.9, index: GraphIndexConfig | None = None
) -> DataFrame:
    """Match ``embedding`` vectors with cosine similarity of at least ``threshold``, with no false positives.

    Returns one row per ``vec_id`` with ``n_links`` (match count), ``component_id`` (smallest id in its connected
    component), ``kept`` (whether it has that id) and the overall ``audited_recall``. Vectors that are null, empty,
    all zero or contain null or non-finite values never match, nor do vectors of different lengths. Null ids are
    dropped, and rows with the same id are treated as a single vector. Other columns are ignored.
    """
    if not -1 <= threshold <= 1:
        raise ValueError("threshold must be a cosine")
    # Keep float32 input as is to halve the shuffle size. Tasks upcast it losslessly.
    is_float32 = embeddings.select("embedding").dtypes[0][1] == "array<float>"
    vector = col("embedding").cast("array<float>" if is_float32 else "array<double>")
    is_valid = forall(vector, lambda x: F.abs(x) < float("inf")) & exists(
        vector, lambda x: x != 0
    )
    hashes = [xxhash64(lit(seed), "vector") for seed in range(2)]
    vectors = embeddings.select(
        col("vec_id").cast("long").alias("id"), when(is_valid, vector).alias("vector")
    )
    vectors = vectors.withColumn(
        "digest", struct(*hashes, isnotnull("vector").alias("usable"))
    )
    distinct_df, members = collapse_exact_duplicates(vectors)
    nodes = distinct_df.join(
        vectors.dropna().withColumnRenamed("id", "node"), ["node", "digest"]
    )
    nodes = materialize(
        nodes.select("node", "copies", "vector").dropDuplicates(["node"])
    )
    matches, recall = _search_with_recall_check(
        nodes, threshold, index or GraphIndexConfig()
    )

    components = with_component(members, connected_components(matches), "component")
    components = components.join(
        materialize(_count_links(matches)), "node", "left"
    ).fillna(0, "links")
    component_id = when(col("digest.usable"), col("component")).otherwise(col("id"))
    return components.select(
        col("id").alias("vec_id"),
        when(col("digest.usable"), col("links") + col("copies") - 1)
        .otherwise(0)
        .alias("n_links"),
        component_id.alias("component_id"),
        (component_id == col("id")).alias("kept"),
        lit(recall).alias("audited_recall"),
    )
