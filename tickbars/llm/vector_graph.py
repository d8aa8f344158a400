"""A proximity graph with robust pruning over the unit vectors of one shard (Subramanya et al., 2019)."""

import numpy as np

from tickbars.llm.arrays import run_offsets

DEGREE = 24
NEAR_CANDIDATES = 32
FAR_CANDIDATES = 16
# An edge is pruned if a selected neighbour is this many times closer to the target than the source node is.
ALPHA = 1.2
QUERY_BATCH_SIZE = 128
MAX_GATHER_ELEMENTS = 1 << 18


def paired_dot_products(
    vectors: np.ndarray, left: np.ndarray, right: np.ndarray
) -> np.ndarray:
    """Compute the dot product of each (``left``, ``right``) row pair, in chunks to bound memory use."""
    chunk_size = max(1, MAX_GATHER_ELEMENTS // vectors.shape[1])
    products = np.empty(len(left), vectors.dtype)
    for chunk in (
        slice(start, start + chunk_size) for start in range(0, len(left), chunk_size)
    ):
        products[chunk] = np.einsum(
            "ij,ij->i",
            vectors.take(left[chunk], axis=0),
            vectors.take(right[chunk], axis=0),
        )
    return products


def build_graph(vectors: np.ndarray, seed: int) -> np.ndarray:
    """Build a symmetric boolean adjacency matrix from robustly pruned edges to nearest and random nodes."""
    nodes = np.arange(len(vectors))
    squared_distance = np.maximum(2 - 2 * (vectors @ vectors.T), 0)
    nearest = np.argpartition(
        squared_distance, min(NEAR_CANDIDATES, nodes[-1]), axis=1
    )[:, : NEAR_CANDIDATES + 1]
    candidates = np.hstack(
        [
            nearest,
            np.random.default_rng(seed).integers(
                len(nodes), size=(len(nodes), FAR_CANDIDATES)
            ),
        ]
    )
    candidate_dists = np.where(
        candidates == nodes[:, None],
        np.inf,
        squared_distance[nodes[:, None], candidates],
    )
    adjacency = np.zeros(squared_distance.shape, bool)
    for _ in range(DEGREE):
        closest = candidate_dists.argmin(axis=1)
        selected = candidates[nodes, closest]
        adjacency[nodes, selected] |= np.isfinite(candidate_dists[nodes, closest])
        occluded = (
            ALPHA**2 * squared_distance[selected[:, None], candidates] < candidate_dists
        )
        candidate_dists[occluded | (candidates == selected[:, None])] = np.inf
    return adjacency | adjacency.T


def _beam_search(
    vectors: np.ndarray,
    edges: np.ndarray,
    queries: np.ndarray,
    threshold: float,
    beam_width: int,
) -> np.ndarray:
    num_nodes = len(edges)
    rows = np.arange(len(queries))
    medoid = (vectors[:num_nodes] @ vectors[:num_nodes].mean(axis=0)).argmax()
    matches, visited = np.zeros((2, len(queries), num_nodes), bool)
    frontier = np.full(visited.shape, -np.inf, np.float32)
    beam = np.full((len(queries), beam_width), -np.inf, np.float32)
    visited[:, medoid] = visited[
        rows[queries < num_nodes], queries[queries < num_nodes]
    ] = True
    row, node = np.nonzero(visited)
    while True:
        similarity = paired_dot_products(vectors, queries[row], node)
        in_range = similarity >= threshold
        matches[row, node], frontier[row, node] = in_range, np.where(
            in_range, -np.inf, similarity
        )

        best = frontier.argmax(axis=1)
        worst = beam.argmin(axis=1)
        active = np.flatnonzero(frontier[rows, best] > beam[rows, worst])
        beam[active, worst[active]], frontier[active, best[active]] = (
            frontier[active, best[active]],
            -np.inf,
        )
        row = np.append(row[in_range], active)
        node = np.append(node[in_range], best[active])
        if not len(row):
            return matches

        order = np.argsort(row, kind="stable")
        starts = run_offsets(row[order])[:-1]
        neighbour_bits = np.zeros((len(queries), edges.shape[1]), edges.dtype)
        neighbour_bits[row[order[starts]]] = np.bitwise_or.reduceat(
            edges[node[order]], starts
        )
        discovered = (
            np.unpackbits(neighbour_bits.view(np.uint8), axis=1, count=num_nodes).view(
                bool
            )
            & ~visited
        )
        visited |= discovered
        row, node = np.divmod(np.flatnonzero(discovered), num_nodes)


def range_search(
    vectors: np.ndarray,
    adjacency: np.ndarray,
    queries: np.ndarray,
    threshold: float,
    beam_width: int,
) -> np.ndarray:
    """Return a mask per query of the nodes that beam search finds with similarity of at least ``threshold``.

    The graph's nodes are the first rows of ``vectors``, and ``queries`` are row indices. Each search starts at the
    medoid, and also at the query if it is a node. It expands the best frontier node until ``beam_width`` better
    ones have been expanded. Nodes in range are always expanded and do not count against the beam width, so the
    search widens with the number of matches.
    """
    edges = np.packbits(
        np.pad(adjacency, ((0, 0), (0, -len(adjacency) % 64))), axis=1
    ).view(np.uint64)
    batches = np.split(queries, range(QUERY_BATCH_SIZE, len(queries), QUERY_BATCH_SIZE))
    return np.vstack(
        [
            _beam_search(vectors, edges, batch, threshold, beam_width)
            for batch in batches
        ]
    )
