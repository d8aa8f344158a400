"""Tokenize full texts with a ``tokenizers`` file, storing token ids as little-endian unsigned 32-bit integers."""

from collections.abc import Iterator
from itertools import chain
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from tokenizers import Encoding, Tokenizer

from tickbars.llm.arrays import lengths_to_offsets, to_binary, to_lists
from tickbars.llm.words import TokenizedTexts, hash_strings, select_texts, slice_batches

TOKEN = np.dtype("<u4")
CACHE_BYTES = 48 * 1024 * 1024
WORDS_PER_CALL = 64


class CachingEncoder:
    """Text encoder that caches the token ids of each distinct word if the tokenizer discards whitespace."""

    def __init__(self, definition: str):
        self._tokenizer = Tokenizer.from_str(definition)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        probe = " One  word,\n\tthen 2 more. "
        self._by_word = self._encode(probe).ids == [
            token for word in probe.split() for token in self._encode(word).ids
        ]
        # Word cache: sorted word hashes and, for each, the index of its token ids in ``_ids``.
        self._hashes = np.empty(0, np.uint64)
        self._places = np.empty(0, np.int32)
        self._ids = pa.array([], pa.binary())

    def _encode(self, text: str) -> Encoding:
        return self._tokenizer.encode(text, add_special_tokens=False)

    def _encode_words(self, words: list[str]) -> pa.BinaryArray:
        """Encode words in batches and split by token offset, since call overhead costs as much as encoding a word."""
        word_starts = lengths_to_offsets(np.fromiter(map(len, words), np.int64) + 1)
        token_ids, token_starts = [], []
        for batch_start, char_offset in zip(
            range(0, len(words), WORDS_PER_CALL), word_starts[::WORDS_PER_CALL].tolist()
        ):
            encoding = self._encode(
                " ".join(words[batch_start : batch_start + WORDS_PER_CALL])
            )
            token_ids += encoding.ids
            token_starts += [char_offset + start for start, _ in encoding.offsets]
        return to_binary(
            np.searchsorted(token_starts, word_starts), np.fromiter(token_ids, TOKEN)
        )

    def _word_ids(self, words: pa.Array) -> pa.BinaryArray:
        hashes = hash_strings(words)
        sort_order = np.argsort(hashes)
        hashes = hashes[sort_order]
        cache_slots = self._hashes.searchsorted(hashes)
        is_cached = cache_slots < len(self._hashes)
        is_cached[is_cached] = self._hashes[cache_slots[is_cached]] == hashes[is_cached]
        miss_indices = sort_order[~is_cached]
        entry_indices = np.empty(len(words), np.int32)
        entry_indices[sort_order[is_cached]] = self._places[cache_slots[is_cached]]
        entry_indices[miss_indices] = len(self._ids) + np.arange(len(miss_indices))
        token_ids = pa.concat_arrays(
            [
                self._ids,
                self._encode_words(np.asarray(words.take(miss_indices)).tolist()),
            ]
        )
        if token_ids.nbytes + self._hashes.nbytes + self._places.nbytes <= CACHE_BYTES:
            self._hashes = np.insert(
                self._hashes, cache_slots[~is_cached], hashes[~is_cached]
            )
            self._places = np.insert(
                self._places, cache_slots[~is_cached], entry_indices[miss_indices]
            )
            self._ids = token_ids
        return token_ids.take(entry_indices)

    def encode(self, texts: pa.Array) -> pa.BinaryArray:
        if not self._by_word:
            token_ids = [self._encode(text or "").ids for text in texts.to_pylist()]
            offsets = lengths_to_offsets(np.fromiter(map(len, token_ids), np.int64))
            return to_binary(
                offsets, np.fromiter(chain.from_iterable(token_ids), TOKEN)
            )
        words = TokenizedTexts.of(texts)
        return pc.binary_join(
            to_lists(words.offsets, self._word_ids(words.vocabulary).take(words.codes)),
            b"",
        )


def tokenize(docs: DataFrame, tokenizer_path: str) -> DataFrame:
    """Return each row's ``doc_id`` and binary token ``ids``, without adding special tokens. Null text has no tokens."""
    broadcast_state = docs.sparkSession.sparkContext.broadcast(
        {"definition": Path(tokenizer_path).read_text("utf-8")}
    )

    def encode_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        # A Python worker reuses its copy of a broadcast value across tasks, so the encoder's word cache persists too.
        worker_state = broadcast_state.value
        if "encoder" not in worker_state:
            worker_state["encoder"] = CachingEncoder(worker_state["definition"])
        for batch in slice_batches(batches):
            yield pa.record_batch(
                {
                    "doc_id": batch["doc_id"],
                    "ids": worker_state["encoder"].encode(batch["text"]),
                }
            )

    return select_texts(docs).mapInArrow(encode_batches, "doc_id long, ids binary")
