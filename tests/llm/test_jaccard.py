import random
from collections import Counter
from fractions import Fraction
from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.llm import corpus
from tickbars.llm import jaccard
from tickbars.llm.jaccard import JaccardJoin, drop_near_duplicates
from tickbars.llm.shingles import ShingleTile, build_shingle_sets


def get_shingles(text, width=5):
    words = [word.lower() for word in corpus.split_words(text)]
    return {
        tuple(words[start : start + width])
        for start in range(max(len(words) - width, 0) + 1)
    } - {()}


def brute_force_links(texts, width=5, threshold=Fraction(4, 5)):
    shingles = {
        doc_id: get_shingles(text, width) for doc_id, text in sorted(texts.items())
    }
    similarities = {
        (left, right): Fraction(
            len(shingles[left] & shingles[right]), len(shingles[left] | shingles[right])
        )
        for left, right in combinations(shingles, 2)
        if not shingles[left].isdisjoint(shingles[right])
    }
    return {
        pair: float(similarity)
        for pair, similarity in similarities.items()
        if similarity >= threshold
    }


def apply_random_edits(rng, words, num_edits):
    words = list(words)
    for _ in range(num_edits):
        position = rng.randrange(len(words))
        words[position : position + rng.randint(0, 1)] = corpus.generate_words(
            rng, rng.randint(0, 2)
        )
    return words


@pytest.fixture(scope="module")
def texts():
    rng = random.Random(3)
    unique_words = [f"w{i}" for i in range(104)]
    shared_prefix, cluster_words, chain_words = (
        corpus.generate_words(rng, 90) for _ in range(3)
    )
    long_doc_words = corpus.generate_words(rng, 30_000)
    all_texts = [
        *corpus.EDGE_CASE_TEXTS * 2,
        *[
            "Two Words",
            "two\twords ",
            "Ä b",
            "ä b",
            "a b c d e",
            "a b c d",
            "la " * 9,
            "la " * 200,
        ],
        # Exactly at the threshold, and one shingle below it.
        *[
            " ".join(unique_words),
            " ".join(unique_words[:84]),
            " ".join(unique_words[21:]),
        ],
        *[
            " ".join(shared_prefix + corpus.generate_words(rng, rng.randint(1, 40)))
            for _ in range(40)
        ],
        *[
            " ".join(apply_random_edits(rng, cluster_words, rng.randint(0, 4)))
            for _ in range(90)
        ],
        *[
            " ".join(chain_words := apply_random_edits(rng, chain_words, 1))
            for _ in range(30)
        ],
        *[
            " ".join(apply_random_edits(rng, long_doc_words, num_edits))
            for num_edits in (0, 100, 3000)
        ],
        *[corpus.generate_text(rng, rng.randint(1, 200)) for _ in range(30)],
    ]
    return dict(zip(rng.sample(range(-500, 500), len(all_texts)), all_texts))


@pytest.mark.parametrize(
    ("width", "threshold", "chunk"), [(5, Fraction(4, 5), 7), (2, Fraction(1, 2), 100)]
)
def test_groups_pairs_and_link_counts_match_brute_force(
    spark, monkeypatch, texts, width, threshold, chunk
):
    monkeypatch.setattr(jaccard, "CHUNK_NODES", chunk)
    rows = [*texts.items(), *list(texts.items())[:40], (None, "no id at all")]
    join = JaccardJoin(
        corpus.with_conflicting_columns(corpus.documents(spark, rows)),
        width,
        float(threshold),
    )
    edges = brute_force_links(texts, width, threshold)
    roots = corpus.reference_connected_components(texts, edges)
    canonical_ids = {
        text: doc_id
        for doc_id, text in sorted(texts.items(), reverse=True)
        if corpus.split_words(text)
    }

    assert sorted(join.groups().collect()) == [
        (
            doc_id,
            len(get_shingles(text, width)),
            roots[doc_id],
            canonical_ids.get(text, doc_id),
        )
        for doc_id, text in sorted(texts.items())
    ]
    expected_pairs = [
        (*pair, similarity)
        for pair, similarity in edges.items()
        if set(pair) <= set(canonical_ids.values())
    ]
    assert sorted(join.pairs().collect()) == sorted(expected_pairs)
    degrees = Counter(doc_id for pair in edges for doc_id in pair)
    assert sorted(join.link_counts().collect()) == [
        (doc_id, degrees[doc_id]) for doc_id in sorted(texts)
    ]


def test_drop_near_duplicates_keeps_one_row_per_group_and_preserves_columns(spark):
    text = corpus.generate_text(random.Random(4), 100)
    rows = [
        (7, text),
        *[(3, f"{text} more")] * 2,
        (9, None),
        (10, None),
        (None, text),
        (5, "a"),
        (5, "b"),
    ]
    docs = corpus.with_conflicting_columns(corpus.documents(spark, rows))
    deduplicated_df = drop_near_duplicates(docs)
    assert deduplicated_df.columns == docs.columns
    assert sorted((row.doc_id, row.node) for row in deduplicated_df.collect()) == [
        (doc_id, "mine") for doc_id in (3, 5, 9, 10)
    ]


def test_empty_input_returns_no_groups(spark):
    join = JaccardJoin(corpus.documents(spark, []))
    assert (
        join.groups().collect()
        == join.pairs().collect()
        == join.link_counts().collect()
        == []
    )


@settings(deadline=None)
@given(
    st.lists(st.none() | st.text("aAb \n ", max_size=40), max_size=6), st.integers(1, 6)
)
def test_shingle_set_sizes_match_reference(texts, width):
    offsets, _ = build_shingle_sets(pa.array(texts, pa.string()), width)
    assert np.diff(offsets).tolist() == [
        len(get_shingles(text, width)) for text in texts
    ]


@settings(deadline=None)
@given(st.lists(st.sets(st.integers(-300, 300), min_size=1), min_size=2, max_size=5))
def test_signature_bound_never_underestimates_overlap(sets):
    tile = ShingleTile(pa.array(map(sorted, sets)), Fraction(4, 5))
    candidates = np.arange(len(sets))
    assert tile.overlap(0, candidates).tolist() == [
        len(sets[0] & other) for other in sets
    ]
    assert (tile.overlap_bound(0, candidates) >= tile.overlap(0, candidates)).all()


def test_signature_bound_prunes_unrelated_sets():
    sets = np.sort(np.random.default_rng(5).integers(1 << 62, size=(50, 200)))
    assert (
        ShingleTile(pa.array(list(sets)), Fraction(4, 5))
        .overlap_bound(0, np.arange(1, 50))
        .max()
        < 100
    )
