import heapq
import random

import numpy as np
import pytest
from pyspark.sql.functions import lit, xxhash64
from sentencepiece import SentencePieceProcessor

from tests.llm import corpus
from tickbars.llm.arrays import hash_combine
from tickbars.llm.merge_dropout import PieceModel, decode, encode
from tickbars.llm.queries import PIECE_MODEL, get_tokenizer_path


@pytest.fixture(scope="module")
def model():
    return PieceModel(get_tokenizer_path(PIECE_MODEL))


@pytest.fixture(scope="module")
def library():
    return SentencePieceProcessor(model_file=get_tokenizer_path(PIECE_MODEL))


@pytest.fixture(scope="module")
def texts():
    rng = random.Random(9)
    return [
        *corpus.EDGE_CASE_TEXTS,
        *[
            "The  quick brown fox\n\tjumps ",
            " leading",
            "<s> <unk> <0x41>",
            "Straße 𝔘 ﬁ 1234",
        ],
        *[" " * 300, "=" * 200, "internationalisation" * 20],
        *[corpus.generate_text(rng, 60) for _ in range(10)],
        *["".join(rng.choices("aet nr\né漢", k=150)) for _ in range(10)],
    ]


def spelling(processor, symbol):
    is_known = not processor.is_unknown(processor.piece_to_id(symbol))
    return [symbol] if is_known else [f"<0x{byte:02X}>" for byte in symbol.encode()]


def reference_bpe_encode(processor, text, doc_seed, dropout):
    """Encode with BPE-dropout, applying one merge at a time from a single priority queue for the whole text."""
    symbols = dict(enumerate(("▁" + text).replace(" ", "▁")))
    merge_queue = []

    def enqueue_merge(left):
        right = left + len(symbols[left])
        if right in symbols and not processor.is_unknown(
            piece := processor.piece_to_id(symbols[left] + symbols[right])
        ):
            heapq.heappush(
                merge_queue, (-processor.get_score(piece), left, right, piece)
            )

    for position in symbols:
        enqueue_merge(position)
    while merge_queue:
        _, left, right, piece = heapq.heappop(merge_queue)
        is_current = symbols.get(left, "\0") + symbols.get(
            right, "\0"
        ) == processor.id_to_piece(piece)
        if (
            is_current
            and hash_combine(np.array([doc_seed]) + left, piece)[0] / 2**64 >= dropout
        ):
            symbols[left] += symbols.pop(right)
            enqueue_merge(left)
            if left:
                enqueue_merge(
                    next(
                        position
                        for position in range(left - 1, -1, -1)
                        if position in symbols
                    )
                )
    return [
        piece
        for symbol in symbols.values()
        for piece in processor.piece_to_id(spelling(processor, symbol))
    ]


def test_encode_without_dropout_matches_sentencepiece(spark, model, library, texts):
    plain_texts = [text for text in texts if text is not None and "▁" not in text]
    actual = (
        corpus.documents(spark, enumerate(plain_texts))
        .select("doc_id", encode(model, dropout=0))
        .collect()
    )
    assert [ids for _, ids in sorted(actual)] == library.encode(
        plain_texts, num_threads=1
    )


def test_encode_with_dropout_matches_reference(spark, model, library, texts):
    docs = corpus.documents(
        spark, enumerate(text for text in texts if text and "▁" not in text)
    )
    encoded_df = docs.select(
        "text", xxhash64(lit(4), "doc_id"), encode(model, dropout=0.3, seed=4)
    )
    for text, doc_seed, ids in encoded_df.collect():
        assert ids == reference_bpe_encode(library, text, doc_seed, 0.3)


@pytest.mark.parametrize("dropout", [0.1, 1.0])
def test_encode_decode_round_trip(spark, model, library, texts, dropout):
    rows = [
        *enumerate(texts),
        (None, "no id"),
        (99, corpus.generate_text(random.Random(1), 120_000)),
    ]
    docs = corpus.with_conflicting_columns(corpus.documents(spark, rows)).withColumn(
        "ids", encode(model, dropout=dropout)
    )
    for text, ids, decoded in docs.select(
        "text", "ids", decode(model, "ids")
    ).collect():
        assert decoded == text
        assert ids is None if text is None else library.decode(ids) == text


def test_segmentation_is_deterministic_and_varies_by_seed_and_doc_id(
    spark, model, texts
):
    docs = corpus.documents(spark, [(1, texts[20]), (1, texts[20]), (2, texts[20])])
    actual = sorted(
        docs.select(
            "doc_id", encode(model), encode(model, seed=1), encode(model, dropout=0)
        ).collect()
    )
    assert actual[0] == actual[1]
    assert len({tuple(ids) for row in actual for ids in row[1:]}) == 5
    assert len(actual[0][3]) < len(actual[0][1]) < 1.3 * len(actual[0][3])


def test_decode_handles_control_tokens_invalid_ids_and_malformed_utf8(
    spark, model, library
):
    ids = [
        1,
        library.piece_to_id("▁a"),
        None,
        -1,
        10**6,
        library.piece_to_id("<0xFF>"),
        2,
    ]
    assert (
        spark.createDataFrame([(ids,)], "ids array<int>")
        .select(decode(model, "ids"))
        .first()[0]
        == "a�"
    )


def test_empty_input_returns_no_rows(spark, model):
    assert (
        corpus.documents(spark, []).select(decode(model, encode(model))).collect() == []
    )
