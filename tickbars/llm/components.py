"""Exact deduplication and connected components."""

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, greatest, least, when

from tickbars.workspace import materialize

EDGE_SCHEMA = "node long, root long"


def collapse_exact_duplicates(df: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Deduplicate by ``digest``, using the smallest ``id`` in each group as its canonical ``node``.

    Returns two DataFrames: one row per digest with its ``node`` and ``copies`` count, and one row per id with its
    digest, node and copies. Null ids are dropped. For duplicate ids, the smallest digest is used.
    """
    df = materialize(
        df.dropna(subset=["id"]).groupBy("id").agg(F.min("digest").alias("digest"))
    )
    # Materialize because AQE only splits a skewed join key if neither side comes directly from an aggregate.
    distinct_df = materialize(
        df.groupBy("digest").agg(F.min("id").alias("node"), count("*").alias("copies"))
    )
    return distinct_df, df.join(distinct_df, "digest")


def _canonicalize_edges(edges: DataFrame) -> DataFrame:
    ordered = edges.select(
        greatest("node", "root").alias("node"), least("node", "root").alias("root")
    )
    return materialize(ordered.filter(col("node") != col("root")).distinct())


def _find_unconverged_nodes(edges: DataFrame) -> DataFrame:
    """Return nodes that are not the root or a leaf of a star graph, with their smallest neighbour as ``parent``."""
    endpoints = edges.unionByName(
        edges.select(col("root").alias("node")), allowMissingColumns=True
    )
    nodes = endpoints.groupBy("node").agg(
        F.min("root").alias("parent"), count("*").alias("degree")
    )
    return materialize(
        nodes.filter(col("parent").isNotNull() & (col("degree") > 1)).drop("degree")
    )


def connected_components(edges: DataFrame) -> DataFrame:
    """Map each node to the smallest node in its component, given edges between ``node`` and ``root``.

    The smallest node itself has no output row. Each iteration redirects a node's parent edge to its grandparent
    and moves its other edges to the parents of both endpoints (Liu and Tarjan, 2019), halving path lengths.
    Uses only aggregations and joins, so no task has to collect a whole component.
    """
    edges = _canonicalize_edges(edges)
    while not (parents := _find_unconverged_nodes(edges)).isEmpty():
        joined = edges.join(parents, "node", "left").join(
            parents.toDF("root", "root_parent"), "root", "left"
        )
        source = when(col("parent") != col("root"), col("parent")).otherwise(
            col("node")
        )
        edges = _canonicalize_edges(
            joined.select(
                source.alias("node"), coalesce("root_parent", "root").alias("root")
            )
        )
    return edges


def with_component(df: DataFrame, components: DataFrame, output_col: str) -> DataFrame:
    """Add ``output_col`` with the smallest node in each row's component, defaulting to the row's own ``node``."""
    return (
        df.join(components, "node", "left")
        .withColumn(output_col, coalesce("root", "node"))
        .drop("root")
    )


def local_components(adjacency: np.ndarray) -> np.ndarray:
    """Label each node with the smallest index in its component, given a symmetric boolean adjacency matrix."""
    roots = np.arange(len(adjacency))
    unvisited = adjacency.any(axis=1)
    for root in np.flatnonzero(unvisited):
        frontier = [root] if unvisited[root] else []
        while len(frontier):
            roots[frontier], unvisited[frontier] = root, False
            frontier = np.flatnonzero(adjacency[frontier].any(axis=0) & unvisited)
    return roots
