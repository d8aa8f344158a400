import random
from itertools import pairwise

import numpy as np

from tests.llm.corpus import reference_connected_components
from tickbars.llm.components import EDGE_SCHEMA, connected_components, local_components


def test_component_root_is_min_node_for_chain_star_and_random_graphs(spark):
    rng = random.Random(1)
    chain = list(pairwise(rng.sample(range(-20, 20), 40)))
    star = [(999, leaf) for leaf in range(100, 400)]
    random_edges = [
        (rng.randrange(1000, 1100), rng.randrange(1000, 1100)) for _ in range(80)
    ]
    edges = [*chain, *star, *star, *random_edges, (5000, 5000)]
    expected = reference_connected_components(
        {node for edge in edges for node in edge}, edges
    )
    actual = connected_components(spark.createDataFrame(edges, EDGE_SCHEMA)).collect()
    assert sorted(actual) == sorted(
        (node, root) for node, root in expected.items() if node != root
    )


def test_local_components_match_reference():
    adjacency = np.random.default_rng(2).random((80, 80)) < 0.01
    adjacency |= adjacency.T
    expected = reference_connected_components(range(80), zip(*np.nonzero(adjacency)))
    assert dict(enumerate(local_components(adjacency))) == expected
