import numpy as np
import pyarrow as pa
import pytest

from tests.llm import corpus
from tickbars.llm.embeddings import GraphIndexConfig, near_duplicate_vectors
from tickbars.llm.vector_cells import Clustering, normalize_rows
from tickbars.llm.vector_graph import DEGREE, build_graph, range_search


def embeddings(spark, rows):
    schema = pa.schema({"vec_id": pa.int64(), "embedding": pa.list_(pa.float64())})
    return spark.createDataFrame(
        pa.Table.from_pylist([dict(zip(schema.names, row)) for row in rows], schema)
    )


def generate_vectors_at_cosine(rng, vectors, low, high):
    """Return a random neighbour of each unit vector, with cosine similarity between ``low`` and ``high``."""
    orthogonal = rng.normal(size=vectors.shape)
    orthogonal = normalize_rows(
        orthogonal - vectors * (orthogonal * vectors).sum(axis=1, keepdims=True)
    )
    cosine = rng.uniform(low, high, (len(vectors), 1))
    return cosine * vectors + np.sqrt(1 - cosine**2) * orthogonal


@pytest.fixture(scope="module")
def vectors():
    rng = np.random.default_rng(7)
    base_vectors = normalize_rows(rng.normal(size=(1200, 32)))
    near_duplicates = generate_vectors_at_cosine(
        rng, base_vectors[[0] * 600], 0.94, 0.999
    )
    return rng.permutation(
        np.vstack(
            [
                base_vectors,
                generate_vectors_at_cosine(rng, base_vectors[:400], 0.88, 0.94),
                near_duplicates,
                base_vectors[[1] * 50],
            ]
        )
    )


@pytest.mark.parametrize(
    "index",
    [
        GraphIndexConfig(shard_size=256),
        GraphIndexConfig(shard_size=512, overlap=1, beam=4),
    ],
)
def test_near_duplicates_have_no_false_positives_and_meet_recall_target(
    spark, vectors, index
):
    result_df = near_duplicate_vectors(
        embeddings(spark, enumerate(vectors.tolist())), index=index
    )
    actual = result_df.toArrow().sort_by("vec_id").to_pandas()
    adjacency = (vectors @ vectors.T >= 0.9) & ~np.eye(len(vectors), dtype=bool)
    true_degrees = adjacency.sum(axis=1)
    roots = corpus.reference_connected_components(
        range(len(vectors)), zip(*np.nonzero(adjacency))
    )

    assert (actual.n_links <= true_degrees).all()
    assert (
        actual.n_links[true_degrees > 0] / true_degrees[true_degrees > 0]
    ).mean() >= 0.95
    assert actual.audited_recall.min() >= index.min_recall
    assert all(
        roots[vec_id] == roots[component_id]
        for vec_id, component_id in zip(actual.vec_id, actual.component_id)
    )
    assert (
        actual.groupby("component_id").vec_id.transform("min") == actual.component_id
    ).all()
    assert (actual.kept == (actual.vec_id == actual.component_id)).all()


def test_invalid_vectors_have_no_matches_and_threshold_is_inclusive(spark):
    invalid_vectors = [
        None,
        [],
        [0.0, 0.0, 0.0],
        [1.0, None, 0.0],
        [1.0, float("nan"), 0.0],
        [float("inf"), 1.0, 0.0],
    ] * 2
    valid_vectors = [
        [3.0, 1.0, 0.0],
        [3.0, 0.0, 1.0],
        [3.0, 0.0, 1.0],
        [3.0, 1.0],
        [0.0, 1e200, 0.0],
        [0.0, 1e-200, 0.0],
    ]
    rows = [
        *enumerate(valid_vectors),
        *enumerate(invalid_vectors, start=100),
        (1, valid_vectors[1]),
        (None, valid_vectors[0]),
    ]
    result_df = near_duplicate_vectors(
        corpus.with_conflicting_columns(embeddings(spark, rows))
    ).drop("audited_recall")
    assert sorted(result_df.collect()) == [
        *[
            (0, 2, 0, True),
            (1, 2, 0, False),
            (2, 2, 0, False),
            (3, 0, 3, True),
            (4, 1, 4, True),
            (5, 1, 4, False),
        ],
        *[(vec_id, 0, vec_id, True) for vec_id in range(100, 112)],
    ]


def test_single_precision_vectors_are_compared_in_double_precision(spark):
    rng = np.random.default_rng(10)
    base_vectors = normalize_rows(rng.normal(size=(40, 32)))
    rounded_vectors = (
        np.vstack(
            [base_vectors, generate_vectors_at_cosine(rng, base_vectors, 0.9, 0.9)]
        )
        .astype(np.float32)
        .astype(float)
    )
    df = embeddings(spark, enumerate(rounded_vectors.tolist())).selectExpr(
        "vec_id", "cast(embedding AS array<float>)"
    )
    expected = (
        normalize_rows(rounded_vectors) @ normalize_rows(rounded_vectors).T >= 0.9
    ).sum(axis=1) - 1
    assert set(expected) == {0, 1}
    assert [
        row.n_links for row in sorted(near_duplicate_vectors(df).collect())
    ] == expected.tolist()


def test_empty_input_returns_no_rows(spark):
    assert near_duplicate_vectors(embeddings(spark, [])).collect() == []


def test_estimated_cluster_collision_rate_matches_observed_rate():
    rng = np.random.default_rng(9)
    points = normalize_rows(rng.normal(size=(3000, 64)))
    sample, neighbours = (
        pa.array(list(rows))
        for rows in (points, generate_vectors_at_cosine(rng, points, 0.9, 0.9))
    )
    clustering = Clustering.fit(sample, clusters=2500)
    for overlap in (2, 8):
        sample_clusters, neighbour_clusters = clustering.nearest(
            sample, overlap
        ), clustering.nearest(neighbours, overlap)
        observed_rate = np.mean(
            [
                not set(left).isdisjoint(right)
                for left, right in zip(sample_clusters, neighbour_clusters)
            ]
        )
        assert clustering.meeting_rate(sample, overlap, 0.9) == pytest.approx(
            observed_rate, abs=0.05
        )


def test_range_search_from_medoid_finds_neighbours_in_sparse_graph():
    rng = np.random.default_rng(8)
    nodes = normalize_rows(rng.normal(size=(1500, 64)))
    all_vectors = np.vstack(
        [nodes, generate_vectors_at_cosine(rng, nodes[:300], 0.91, 0.95)]
    ).astype(np.float32)
    adjacency = build_graph(all_vectors[:1500], seed=0)
    matches = range_search(
        all_vectors, adjacency, np.arange(1500, 1800), 0.9, GraphIndexConfig().beam
    )
    assert adjacency.sum() <= 2 * DEGREE * len(nodes)
    assert matches.sum() == matches.diagonal().sum() >= 0.95 * 300
