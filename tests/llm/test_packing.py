import random
from collections import defaultdict
from itertools import accumulate

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given
from hypothesis import strategies as st
from tokenizers import Tokenizer

from tests.llm import corpus
from tickbars.llm import tokens
from tickbars.llm.packing import (
    TournamentTree,
    assemble_sequences,
    split_into_pieces,
    estimate_group_count,
    pack_pieces,
)
from tickbars.llm.queries import PACKING_TOKENIZER, get_tokenizer_path
from tickbars.llm.tokens import TOKEN, CachingEncoder, tokenize


def ids_of(packed):
    return np.frombuffer(packed, TOKEN).tolist()


@pytest.fixture(scope="module")
def texts():
    rng = random.Random(20)
    tokenizer_edge_cases = [
        "It's  ΟΔΟΣ, isn't it?",
        "a<|endoftext|>b <|ENDOFTEXT|>",
        "e ́x y\x1cz\x85w",
        "3.14...!",
    ]
    return [
        *corpus.EDGE_CASE_TEXTS,
        *tokenizer_edge_cases,
        *[corpus.generate_text(rng, rng.choice([3, 10, 30, 200])) for _ in range(300)],
    ]


@pytest.mark.parametrize("name", [PACKING_TOKENIZER, "byte_bpe_50k.json"])
@pytest.mark.parametrize("cache", [0, 10**6])
def test_caching_encoder_matches_tokenizer_on_full_texts(
    monkeypatch, texts, name, cache
):
    monkeypatch.setattr(tokens, "CACHE_BYTES", cache)
    tokenizer = Tokenizer.from_file(get_tokenizer_path(name))
    encoder = CachingEncoder(tokenizer.to_str())
    for batch in (texts[:2], texts[:100], texts[50:], texts):
        actual = encoder.encode(pa.array(batch, pa.string())).to_pylist()
        assert list(map(ids_of, actual)) == [
            tokenizer.encode(text or "", add_special_tokens=False).ids for text in batch
        ]


def test_caching_encoder_matches_tokenizer_on_random_unicode():
    rng = random.Random(22)
    tokenizer = Tokenizer.from_file(get_tokenizer_path(PACKING_TOKENIZER))
    characters = [
        *map(
            chr,
            [*range(0x500), *range(0x1100, 0x1200), *range(0x2000, 0x2130), 0x1F642],
        ),
        *" " * 300,
    ]
    texts = [
        "".join(rng.choices(characters, k=rng.randint(0, 12))) for _ in range(5000)
    ]
    actual = CachingEncoder(tokenizer.to_str()).encode(pa.array(texts)).to_pylist()
    assert list(map(ids_of, actual)) == [
        tokenizer.encode(text, add_special_tokens=False).ids for text in texts
    ]


def test_packs_each_token_exactly_once_with_little_padding(spark, texts):
    rows = [*enumerate(texts), (None, "no id"), (3, texts[3])]
    docs = corpus.with_conflicting_columns(corpus.documents(spark, rows))
    pieces_df = split_into_pieces(
        tokenize(docs, get_tokenizer_path(PACKING_TOKENIZER)), end_id=1, capacity=128
    )
    packed = pack_pieces(
        corpus.with_conflicting_columns(pieces_df), groups=3, capacity=128
    ).cache()
    packed_pieces = packed.orderBy("doc_id", "start").collect()
    sequences = {
        row.sequence_id: row
        for row in assemble_sequences(packed, pad_id=7, capacity=128).collect()
    }
    packed.unpersist()

    tokenizer = Tokenizer.from_file(get_tokenizer_path(PACKING_TOKENIZER))
    expected = defaultdict(list)
    reconstructed = defaultdict(list)
    lengths = defaultdict(dict)
    for doc_id, text in rows:
        expected[doc_id] += [
            *tokenizer.encode(text or "", add_special_tokens=False).ids,
            1,
        ]
    for piece in packed_pieces:
        reconstructed[piece.doc_id] += ids_of(sequences[piece.sequence_id].ids)[
            piece.offset : piece.offset + piece.length
        ]
        lengths[piece.sequence_id][piece.offset] = piece.length
        assert piece.length == min(128, piece.doc_tokens - piece.start)
    assert reconstructed == expected
    for sequence_id, row in sequences.items():
        assert [*row.offsets, row.n_tokens] == [
            0,
            *accumulate(lengths[sequence_id][offset] for offset in row.offsets),
        ]
        assert ids_of(row.ids)[row.n_tokens :] == [7] * (128 - row.n_tokens)
    assert sum(piece.length for piece in packed_pieces) > 0.98 * 128 * len(sequences)


def test_empty_input_returns_no_pieces(spark):
    docs = corpus.documents(spark, [])
    pieces_df = split_into_pieces(
        tokenize(docs, get_tokenizer_path(PACKING_TOKENIZER)), end_id=1
    )
    assert pack_pieces(pieces_df, estimate_group_count(docs)).collect() == []


@given(st.lists(st.integers(1, 20), min_size=1, max_size=50))
def test_tournament_tree_matches_naive_first_fit(lengths):
    tree = TournamentTree(len(lengths), 20)
    bin_loads = [0] * len(lengths)
    for length in lengths:
        expected_bin = next(
            i for i, load in enumerate(bin_loads) if load + length <= 20
        )
        assert tree.place(length) == (expected_bin, bin_loads[expected_bin])
        bin_loads[expected_bin] += length


def test_place_raises_when_piece_exceeds_capacity():
    with pytest.raises(ValueError, match="fits no sequence"):
        TournamentTree(1, 20).place(21)
