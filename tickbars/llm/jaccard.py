"""An exact self-join on the Jaccard similarity of word shingles.

Documents of similar size are compared in tiles (``shingles.ShingleTile``): bitmap signatures give an upper bound
on each overlap, and sorted arrays are intersected only if that bound meets the threshold. Tiling a whole corpus
would take quadratic time, so three steps first prune the candidates without introducing false negatives:

1. Exact duplicates are collapsed into one node.
2. A node with too many shingles unique to it cannot match any other node, and is filtered out.
3. Similar sets share one of their rarest shingles (the prefix filter of Chaudhuri, Ganti and Kaushik, 2006).
   Nodes connected in that way form a neighbourhood, and tiles are built only within neighbourhoods.

Shingles are compared by their 64-bit hashes. Rows with a null ``doc_id`` are dropped, and rows that share one
count as a single document. A null or empty text has no shingles and matches nothing, not even its exact duplicates.
"""

from collections.abc import Iterator
from fractions import Fraction
from functools import cached_property
from math import log

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, GroupedData, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    broadcast,
    ceil,
    coalesce,
    col,
    count,
    desc,
    every,
    explode,
    floor,
    greatest,
    lit,
    max_by,
    pmod,
    row_number,
    sequence,
    sha2,
    sort_array,
    struct,
    transform,
    unhex,
    when,
    xxhash64,
    zeroifnull,
)

from tickbars.llm.arrays import to_lists
from tickbars.llm.components import (
    EDGE_SCHEMA,
    connected_components,
    collapse_exact_duplicates,
    with_component,
)
from tickbars.llm.occurrences import Occurrences, find_duplicate_occurrences
from tickbars.llm.shingles import ShingleTile, build_shingle_sets
from tickbars.llm.words import map_texts, select_texts, sanitize_utf8
from tickbars.workspace import materialize

# Grouping key for one size band of a neighbourhood. Nodes of the next larger band are replicated into it as guests.
BAND = ["neighbourhood", "band"]
# A band is split into chunks of about this size, and a tile holds at most two chunks.
CHUNK_NODES = 100
CHUNK_SHINGLES = 500_000
# Each band samples about 1 / PIVOT_RARITY of one chunk's node count as pivots.
PIVOT_RARITY = 8
# Broadcast up to this many ids (about 60 MB as a hash table). Larger sets use a shuffle join.
MAX_BROADCAST_IDS = 2_000_000


def _digest(text: str = "text") -> Column:
    return unhex(sha2(coalesce(sanitize_utf8(text), lit("")), 256))


def _select_representative_rows(docs: DataFrame, ids: DataFrame) -> DataFrame:
    """Return one row for each ``doc_id`` in ``ids``, choosing the one with the smallest text digest."""
    ids = materialize(ids.select("doc_id"))
    rows = docs.select("doc_id", struct("*").alias("row"))
    rows = rows.join(
        broadcast(ids) if ids.count() <= MAX_BROADCAST_IDS else ids, "doc_id", "semi"
    )
    is_first = (
        row_number().over(Window.partitionBy("doc_id").orderBy(_digest("row.text")))
        == 1
    )
    return rows.withColumn("first", is_first).filter("first").select("row.*")


def _chunk_id(num_chunks: Column) -> Column:
    return pmod(xxhash64("node"), num_chunks)


def _replicate_to_tiles(
    members: DataFrame, chunk_id: Column, num_chunks: Column
) -> DataFrame:
    """Replicate each member to the tiles that pair its chunk with each chunk id below ``num_chunks``."""
    tiles = transform(
        sequence(lit(0), num_chunks - 1),
        lambda other: sort_array(array(chunk_id, other)),
    )
    return members.withColumn("tile", explode(tiles))


def _group_by_tile(banded: DataFrame) -> GroupedData:
    """Group members by tile, with one tile for each pair of chunks in a band."""
    members = banded.withColumn("chunk", _chunk_id(col("chunks")))
    return _replicate_to_tiles(members, col("chunk"), col("chunks")).groupBy(
        *BAND, "tile"
    )


def _find_links_in_tile(
    members: pa.Table, threshold: Fraction
) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """Yield each row index, its matches with larger node ids, and their similarities. No pair repeats across tiles."""
    tile = ShingleTile(members["shingles"], threshold)
    nodes, chunk_ids, is_guest = (
        members[name].to_numpy() for name in ("node", "chunk", "guest")
    )
    chunk_sum = sum(members["tile"][0].as_py())
    for i in range(len(nodes)):
        is_candidate = (
            (nodes > nodes[i])
            & (chunk_ids + chunk_ids[i] == chunk_sum)
            & ~(is_guest & is_guest[i])
        )
        yield i, *tile.similar(i, np.flatnonzero(is_candidate))


class JaccardJoin:
    """A self-join linking documents whose ``width``-word shingles have Jaccard similarity of at least ``threshold``."""

    def __init__(self, docs: DataFrame, width: int = 5, threshold: float = 0.8):
        if width < 1 or not 0 < threshold <= 1:
            raise ValueError(
                "width must be positive, and threshold must lie above 0 and at most at 1"
            )
        self._width = width
        self._threshold = Fraction(threshold).limit_denominator(1_000_000)
        self._docs = docs.select("doc_id", "text").dropna(subset=["doc_id"])

        def count_shingles(batch: pa.RecordBatch) -> dict:
            return {
                "id": batch["doc_id"],
                "sha": batch["sha"],
                "size": np.diff(build_shingle_sets(batch["text"], width)[0]),
            }

        sizes = map_texts(
            select_texts(self._docs, _digest().alias("sha")),
            count_shingles,
            "id long, sha binary, size long",
        )
        nodes, self._members = collapse_exact_duplicates(
            sizes.select("id", struct("sha", "size").alias("digest"))
        )
        self._nodes = nodes.select("node", "digest.size", "copies").filter(
            col("size") > 0
        )

    def _reaches_threshold(self, overlap: Column, size: Column) -> Column:
        return overlap * self._threshold.denominator >= size * self._threshold.numerator

    @cached_property
    def _sets(self) -> DataFrame:
        """The ``shingles`` of each ``node`` that shares enough of them with other documents to be a match candidate."""
        width = self._width

        def extract_occurrences(batch: pa.RecordBatch) -> Occurrences:
            offsets, shingles = build_shingle_sets(batch["text"], width)
            keys = shingles.view(np.uint64)
            doc_ids = np.repeat(batch["doc_id"].to_numpy(), np.diff(offsets))
            return Occurrences(
                keys,
                keys,
                doc_ids,
                np.zeros(len(keys), np.int32),
                np.ones(len(keys), np.int32),
            )

        def extract_shingle_sets(batch: pa.RecordBatch) -> dict:
            return {
                "node": batch["doc_id"],
                "shingles": to_lists(*build_shingle_sets(batch["text"], width)),
            }

        expected_count = (
            self._nodes.agg(F.sum(col("size") * col("copies"))).first()[0] or 0
        )
        shared_shingles = find_duplicate_occurrences(
            select_texts(self._docs), extract_occurrences, expected_count
        )
        shared_counts = (
            shared_shingles.groupBy("doc_id")
            .count()
            .join(self._nodes, col("doc_id") == col("node"))
        )
        candidates = shared_counts.filter(
            self._reaches_threshold(col("count"), col("size"))
        )
        texts = select_texts(_select_representative_rows(self._docs, candidates))
        return materialize(
            map_texts(texts, extract_shingle_sets, "node long, shingles array<long>")
        )

    def _neighbourhoods(self) -> DataFrame:
        """Find connected components, linking each node to the smallest node containing each of its prefix shingles."""
        postings = self._sets.select(
            "node", F.size("shingles").cast("long").alias("size"), explode("shingles")
        )
        doc_frequencies = postings.groupBy("col").agg(
            count("*").alias("holders"), F.min("node").alias("root")
        )
        edges = postings.join(
            materialize(doc_frequencies.filter(col("holders") > 1)), "col"
        )
        edges = edges.groupBy("node", "size", "holders", "root").count()
        # In rarest-first order, the suffix starting at two sets' first shared shingle contains their whole overlap.
        suffix_size = F.sum("count").over(
            Window.partitionBy("node").orderBy(desc("holders"), desc("root"))
        )
        prefix_edges = edges.withColumn(
            "rare", self._reaches_threshold(suffix_size, col("size"))
        ).filter("rare")
        return connected_components(prefix_edges)

    @cached_property
    def _banded(self) -> DataFrame:
        """Each set in its own size band and as a ``guest`` replica in the one below, with the band's chunk count."""
        size = F.size("shingles")
        # A band is slightly wider than the maximum size ratio of similar sets, so rounding cannot skip a band.
        own_band = floor(F.log(size) / (log(1 / self._threshold) + 1e-6))
        members = (
            with_component(self._sets, self._neighbourhoods(), "neighbourhood")
            .withColumn("guest", explode(array(lit(False), lit(True))))
            .withColumn("band", own_band - col("guest").cast("int"))
            .withColumn("load", greatest(size / CHUNK_SHINGLES, lit(1 / CHUNK_NODES)))
        )
        bands = members.groupBy(BAND).agg(
            ceil(F.sum("load")).alias("chunks"),
            F.min("node").alias("first_node"),
            ((count("*") > 1) & ~every("guest")).alias("has_pairs"),
        )
        return materialize(
            members.join(materialize(bands.filter("has_pairs").drop("has_pairs")), BAND)
        )

    def _spanning_links(self, tiled: DataFrame) -> DataFrame:
        """Return at most one edge per tile member, skipping pairs already connected by ``known`` or earlier edges."""
        threshold = self._threshold

        def build_spanning_forest(members: pa.Table) -> pa.Table:
            tile = ShingleTile(members["shingles"], threshold)
            initial_roots = members["known"].to_numpy()
            is_guest = members["guest"].to_numpy()
            roots = initial_roots.copy()
            unvisited = np.ones(len(initial_roots), bool)
            for i in np.flatnonzero(~is_guest):
                unvisited[i] = False
                if len(candidates := np.flatnonzero(unvisited & (roots != roots[i]))):
                    roots_to_merge = np.append(
                        roots[tile.similar(i, candidates)[0]], roots[i]
                    )
                    roots[np.isin(roots, roots_to_merge)] = roots_to_merge.min()
            changed = roots != initial_roots
            return pa.table({"node": initial_roots[changed], "root": roots[changed]})

        members = tiled.select(*BAND, "tile", "known", "guest", "shingles")
        return members.groupBy(*BAND, "tile").applyInArrow(
            build_spanning_forest, EDGE_SCHEMA
        )

    def _components(self) -> DataFrame:
        """Compare each chunk with a few pivots from its band, then tile only pairs not within the largest component.

        A large cluster of near-duplicates is connected by the first pass, and so takes linear time.
        """
        num_chunks = col("chunks")
        is_pivot = (_chunk_id(num_chunks * PIVOT_RARITY) == 0) | (
            col("node") == col("first_node")
        )
        tiles = when(is_pivot, sequence(lit(0), num_chunks - 1)).otherwise(
            array(_chunk_id(num_chunks))
        )
        pivot_tiles = self._banded.withColumn("tile", explode(tiles)).withColumns(
            {"known": col("node"), "guest": col("guest") & (num_chunks == 1)}
        )
        initial_components = connected_components(self._spanning_links(pivot_tiles))

        multi_chunk_members = with_component(
            self._banded.filter(num_chunks > 1), initial_components, "known"
        )
        component_loads = multi_chunk_members.groupBy(*BAND, "known").agg(
            F.sum("load").alias("load")
        )
        unresolved_bands = component_loads.groupBy(BAND).agg(
            max_by("known", struct("load", "known")).alias("main"),
            ceil(F.sum("load") - F.max("load")).alias("outside"),
        )
        unresolved_bands = materialize(unresolved_bands.filter(col("outside") > 0))
        if unresolved_bands.isEmpty():
            return initial_components
        in_main = col("known") == col("main")
        num_outside_chunks = col("outside")
        remaining_tiles = _replicate_to_tiles(
            multi_chunk_members.join(unresolved_bands, BAND),
            when(in_main, num_outside_chunks + _chunk_id(num_chunks)).otherwise(
                _chunk_id(num_outside_chunks)
            ),
            when(in_main, num_outside_chunks).otherwise(
                num_outside_chunks + num_chunks
            ),
        )
        return connected_components(
            initial_components.unionByName(self._spanning_links(remaining_tiles))
        )

    def groups(self) -> DataFrame:
        """Return ``doc_id``, ``n_shingles``, ``component_id`` and ``copy_of`` for each document.

        ``component_id`` is the smallest id in the connected component, and ``copy_of`` the smallest with the same text.
        """
        has_shingles = col("digest.size") > 0
        return with_component(self._members, self._components(), "component").select(
            col("id").alias("doc_id"),
            col("digest.size").alias("n_shingles"),
            when(has_shingles, col("component"))
            .otherwise(col("id"))
            .alias("component_id"),
            when(has_shingles, col("node")).otherwise(col("id")).alias("copy_of"),
        )

    def pairs(self) -> DataFrame:
        """Return each match between distinct texts once: ``left_id`` < ``right_id`` (``copy_of`` ids), ``jaccard``."""
        threshold = self._threshold

        def find_pairs(members: pa.Table) -> pa.Table:
            nodes = members["node"].to_numpy()
            links = _find_links_in_tile(members, threshold)
            edges = [
                (np.full(len(matches), nodes[i]), nodes[matches], similarity)
                for i, matches, similarity in links
            ]
            return pa.table(
                list(map(np.concatenate, zip(*edges))),
                ["left_id", "right_id", "jaccard"],
            )

        return _group_by_tile(self._banded).applyInArrow(
            find_pairs, "left_id long, right_id long, jaccard double"
        )

    def link_counts(self) -> DataFrame:
        """Return each ``doc_id`` with ``n_links``, its number of direct matches, including exact duplicates.

        Tiles return counts, never pairs. Unlike ``groups``, this still compares all near-duplicates pairwise.
        """
        threshold = self._threshold

        def count_links(members: pa.Table) -> pa.Table:
            copies = members["copies"].to_numpy()
            degrees = np.zeros(members.num_rows, np.int64)
            for i, matches, _ in _find_links_in_tile(members, threshold):
                degrees[i] += copies[matches].sum()
                degrees[matches] += copies[i]
            return pa.table({"node": members["node"], "links": degrees}).filter(
                degrees > 0
            )

        tiles = _group_by_tile(self._banded.join(self._nodes, "node"))
        counts = (
            tiles.applyInArrow(count_links, "node long, links long")
            .groupBy("node")
            .agg(F.sum("links").alias("links"))
        )
        n_links = when(
            col("digest.size") > 0, zeroifnull("links") + col("copies") - 1
        ).otherwise(0)
        members_with_counts = self._members.join(materialize(counts), "node", "left")
        return members_with_counts.select(
            col("id").alias("doc_id"), n_links.alias("n_links")
        )


def drop_near_duplicates(
    docs: DataFrame, width: int = 5, threshold: float = 0.8
) -> DataFrame:
    """Keep the row with the smallest id in each near-duplicate cluster, with all its columns unchanged."""
    groups = JaccardJoin(docs, width, threshold).groups()
    return _select_representative_rows(
        docs, groups.filter(col("doc_id") == col("component_id"))
    )
