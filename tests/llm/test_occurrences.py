import random
from collections import defaultdict

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import pytest

from tests.llm import corpus
from tickbars.llm import occurrences
from tickbars.llm.arrays import hash_combine, from_binary, concat_ranges
from tickbars.llm.occurrences import Occurrences, find_duplicate_occurrences
from tickbars.llm.words import TokenizedTexts


def make_occurrences(keys, doc_id):
    keys = hash_combine(np.asarray(keys), 0)
    return Occurrences(
        keys,
        keys,
        np.full(len(keys), doc_id),
        np.arange(len(keys)),
        np.ones(len(keys), int),
    )


def split_by_bucket(tables):
    combined = pa.concat_tables(tables)
    return [
        combined.filter(pc.field("bucket") == bucket)
        for bucket in combined["bucket"].unique()
    ]


@pytest.mark.parametrize("fan_out", [1, 7, 100])
def test_duplicate_words_match_brute_force_with_and_without_relay_stage(
    spark, monkeypatch, fan_out
):
    def extract_word_occurrences(batch):
        words = TokenizedTexts.of(batch["text"])
        hashes = words.hashes()
        doc_ids = batch["doc_id"].to_numpy()[words.owners()]
        return Occurrences(
            hashes,
            hashes,
            doc_ids,
            concat_ranges(0, words.counts),
            np.ones(len(hashes), int),
        )

    monkeypatch.setattr(occurrences, "FAN_OUT", fan_out)
    rng = random.Random(30)
    texts = list(
        enumerate(
            [
                *(corpus.generate_text(rng, rng.randint(1, 60)) for _ in range(80)),
                *corpus.EDGE_CASE_TEXTS,
            ],
            -20,
        )
    )
    docs = corpus.documents(spark, texts, partitions=6).union(
        corpus.documents(spark, [(999, None)], partitions=1)
    )
    positions_by_word = defaultdict(list)
    for doc_id, text in texts:
        for start, word in enumerate(corpus.split_words(text)):
            positions_by_word[word].append((doc_id, start))
    expected = [
        (*position, 1, position != positions[0])
        for positions in positions_by_word.values()
        if len(positions) > 1
        for position in positions
    ]
    assert sorted(
        find_duplicate_occurrences(
            docs, extract_word_occurrences, 40 * occurrences.BUCKET_SIZE
        ).collect()
    ) == sorted(expected)


def test_pack_for_shuffle_emits_one_row_per_block_regardless_of_bucket_count():
    assert (
        len(
            occurrences._pack_for_shuffle(
                make_occurrences(range(100_000), doc_id=1), blocks=50, lanes=400_000
            )["bucket"]
        )
        == 50
    )


def test_relay_pre_aggregates_hot_key_to_one_record_per_lane():
    map_outputs = [
        pa.table(
            occurrences._pack_for_shuffle(
                make_occurrences([7], doc_id), blocks=3, lanes=10
            )
        )
        for doc_id in range(500)
    ]
    buckets = split_by_bucket(
        occurrences._relay(table, lanes=10) for table in split_by_bucket(map_outputs)
    )
    assert max(len(from_binary(table["state"], np.int8)) for table in buckets) < 100
    actual = pa.concat_tables(
        map(occurrences._find_duplicates_in_bucket, buckets)
    ).sort_by("doc_id")
    assert actual["later"].to_pylist() == [False] + [True] * 499
