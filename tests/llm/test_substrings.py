import random
from collections import defaultdict

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.llm import corpus
from tickbars.llm.arrays import hash_combine, lengths_to_offsets, concat_ranges
from tickbars.llm.recompression import select_anchors, recompress
from tickbars.llm.substrings import find_repeats, remove_repeats


def brute_force_removed(texts, width):
    seen, removed_by_doc = set(), defaultdict(set)
    for doc_id, text in sorted(texts.items()):
        words = corpus.split_words(text)
        for start in range(len(words) - width + 1):
            window = tuple(words[start : start + width])
            if window in seen:
                removed_by_doc[doc_id].update(range(start, start + width))
            seen.add(window)
    return removed_by_doc


@pytest.fixture(scope="module")
def texts():
    rng = random.Random(6)
    source_words = corpus.generate_words(rng, 20_000)

    def make_text_with_excerpt(length):
        start = rng.randrange(len(source_words) - length)
        excerpt = rng.choice([" ", "\n", " \t"]).join(
            source_words[start : start + length]
        )
        return f"{corpus.generate_text(rng, rng.randint(0, 9))} {excerpt}\n{corpus.generate_text(rng, rng.randint(0, 9))}"

    samples = [
        *corpus.EDGE_CASE_TEXTS * 2,
        " ".join(source_words),
        *[
            make_text_with_excerpt(length)
            for length in (19, 20, 20, 21, 22, 45, 300) * 15
        ],
        *[make_text_with_excerpt(500)] * 60,
        *["la " * count for count in (19, 20, 21, 500)],
        *[f"{corpus.generate_text(rng, period)} " * 30 for period in (2, 3, 7, 25)],
        *[" ".join(rng.choices("ab", k=1500)) for _ in range(4)],
        " ".join(source_words[:40]).upper(),
    ]
    return dict(zip(rng.sample(range(-(10**12), 10**12), len(samples)), samples))


@pytest.mark.parametrize("width", [20, 3])
def test_removed_words_match_brute_force(spark, texts, width):
    rows = [*texts.items(), *list(texts.items())[::9]]
    actual = find_repeats(
        corpus.with_conflicting_columns(corpus.documents(spark, rows)), width
    ).collect()
    removed_by_doc = brute_force_removed(texts, width)
    assert sorted(row.doc_id for row in actual) == sorted(doc_id for doc_id, _ in rows)
    for row in actual:
        words, removed_positions = (
            corpus.split_words(texts[row.doc_id]),
            removed_by_doc[row.doc_id],
        )
        assert (row.n_words, row.n_removed) == (len(words), len(removed_positions))
        assert {
            position for span in row.removed for position in range(*span)
        } == removed_positions
        assert corpus.split_words(row.text) == [
            word
            for position, word in enumerate(words)
            if position not in removed_positions
        ]
        assert removed_positions or row.text == texts[row.doc_id]


def test_remove_repeats_preserves_other_columns_and_line_breaks(spark):
    rows = [
        (1, "a b c d"),
        (2, "Title\n\na b c then\nmore  text"),
        (3, "b c d"),
        (4, None),
        (None, "a b c d"),
    ]
    docs_df = corpus.with_conflicting_columns(corpus.documents(spark, rows))
    deduplicated_df = remove_repeats(docs_df, width=3)
    assert deduplicated_df.columns == docs_df.columns
    expected = {
        1: "a b c d",
        2: "Title\n\nthen\nmore  text",
        3: "",
        4: None,
        None: "a b c d",
    }
    assert {
        row.doc_id: row.text for row in deduplicated_df.filter("cut = 'mine'").collect()
    } == expected


def test_same_positions_are_removed_from_rows_with_duplicate_ids(spark):
    rows = [(1, "a b c d e f"), (2, "x a b c d e f"), (2, "p q"), (2, None)]
    result_df = find_repeats(corpus.documents(spark, rows), width=3).filter(
        "doc_id = 2"
    )
    assert {(row.text, row.n_removed) for row in result_df.collect()} == {
        ("x", 6),
        ("p", 1),
        (None, 0),
    }


def test_empty_input_returns_no_rows(spark):
    assert find_repeats(corpus.documents(spark, [])).collect() == []


@settings(deadline=None, max_examples=150)
@given(
    st.lists(st.lists(st.integers(0, 3), max_size=60), min_size=1, max_size=4),
    st.integers(1, 12),
)
def test_symbol_ids_identify_one_passage_and_repeated_windows_share_an_anchor(
    texts, width
):
    word_hashes = hash_combine(np.array(sum(texts, []), np.int64), 1)
    lengths = np.array([len(text) for text in texts])
    symbols = recompress(word_hashes, lengths_to_offsets(lengths))
    passages = {}
    for symbol_id, start, end in zip(symbols.name, symbols.start, symbols.end):
        assert (
            passages.setdefault(symbol_id, word_hashes[start:end].tobytes())
            == word_hashes[start:end].tobytes()
        )

    starts = concat_ranges(
        lengths_to_offsets(lengths)[:-1], np.maximum(lengths - width + 1, 0)
    )
    anchor_ids, first_starts, window_counts = select_anchors(
        word_hashes, symbols, starts, width
    )
    is_shared = np.array(
        [(anchor_ids == anchor_id).sum() > 1 for anchor_id in anchor_ids], bool
    )
    windows = [word_hashes[start : start + width].tobytes() for start in starts]
    repeated_starts = {
        start for start, window in zip(starts, windows) if windows.count(window) > 1
    }
    assert (
        repeated_starts
        <= set(concat_ranges(first_starts[is_shared], window_counts[is_shared]))
        <= set(starts)
    )
