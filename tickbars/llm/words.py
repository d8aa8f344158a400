"""Text tokenization over Arrow batches, sliced to limit memory use per task."""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, make_valid_utf8

from tickbars.llm.arrays import (
    from_lists,
    lengths_to_offsets,
    lengths_to_segment_ids,
    concat_ranges,
    run_offsets,
)

SLICE_BYTES = 3 * 1024 * 1024


def sanitize_utf8(text_col: str = "text") -> Column:
    """Replace invalid UTF-8 bytes in a text column with U+FFFD, since Arrow requires valid UTF-8."""
    return make_valid_utf8(col(text_col).cast("string"))


def select_texts(docs: DataFrame, *extra_cols: Column | str) -> DataFrame:
    """Select only ``doc_id``, sanitized ``text`` and ``extra_cols`` to avoid name collisions with output columns."""
    return docs.select(
        col("doc_id").cast("long").alias("doc_id"),
        sanitize_utf8().alias("text"),
        *extra_cols,
    )


def text_slices(texts: pa.Array, slice_bytes: int = SLICE_BYTES) -> Iterator[slice]:
    """Return slices of consecutive rows with about ``slice_bytes`` bytes of text each. A text is never split."""
    starts = lengths_to_offsets(pc.binary_length(texts).fill_null(0).to_numpy())[:-1]
    boundaries = run_offsets(starts // slice_bytes).tolist()
    return map(slice, boundaries, boundaries[1:])


def slice_batches(
    batches: Iterator[pa.RecordBatch], slice_bytes: int = SLICE_BYTES
) -> Iterator[pa.RecordBatch]:
    return (
        batch[rows]
        for batch in batches
        for rows in text_slices(batch["text"], slice_bytes)
    )


def map_texts(
    texts: DataFrame,
    func: Callable[[pa.RecordBatch], dict],
    schema: str,
    slice_bytes: int = SLICE_BYTES,
) -> DataFrame:
    """Apply ``func``, which returns the columns of ``schema``, to every slice of ``texts``."""
    return texts.mapInArrow(
        lambda batches: (
            pa.record_batch(func(batch))
            for batch in slice_batches(batches, slice_bytes)
        ),
        schema,
    )


def hash_strings(strings: pa.Array) -> np.ndarray:
    raw_bytes = strings.cast(pa.large_binary()).to_numpy(zero_copy_only=False)
    return np.fromiter(
        map(xxhash.xxh3_64_intdigest, raw_bytes), np.uint64, len(raw_bytes)
    )


def code_points(strings: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the offsets and flattened Unicode code points of ``strings``, which must not contain nulls."""
    joined = "".join(strings.to_numpy(zero_copy_only=False))
    return lengths_to_offsets(pc.utf8_length(strings).to_numpy()), np.frombuffer(
        joined.encode("utf-32-le"), "<u4"
    )


@dataclass(frozen=True)
class TokenizedTexts:
    """Dictionary-encoded tokens for a batch of texts: text ``i`` is ``vocabulary[codes[offsets[i]:offsets[i + 1]]]``.

    The encoding lets per-token computations run once for each distinct token.
    """

    vocabulary: pa.Array
    codes: np.ndarray
    offsets: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array) -> TokenizedTexts:
        """Tokenize on ASCII whitespace (space and code points 9 to 13). A null text has no tokens."""
        offsets, tokens = from_lists(pc.ascii_split_whitespace(texts))
        is_empty = pc.binary_length(tokens).to_numpy() == 0
        encoded = tokens.filter(~is_empty).dictionary_encode()
        offsets -= np.flatnonzero(is_empty).searchsorted(offsets)
        return cls(encoded.dictionary, encoded.indices.to_numpy(), offsets)

    @property
    def counts(self) -> np.ndarray:
        return np.diff(self.offsets)

    def owners(self) -> np.ndarray:
        """Return the index of the text that each token belongs to."""
        return lengths_to_segment_ids(self.counts)

    def hashes(self) -> np.ndarray:
        return hash_strings(self.vocabulary)[self.codes]

    def window_counts(self, width: int) -> np.ndarray:
        """Count the n-grams of ``width`` tokens in each text."""
        return np.maximum(self.counts - width + 1, 0)

    def rewrite(self, pattern: str, replacement: str) -> TokenizedTexts:
        """Lowercase each token, apply a regex replacement and re-tokenize the result."""
        subtokens = self.of(
            pc.replace_substring_regex(
                pc.utf8_lower(self.vocabulary), pattern, replacement
            )
        )
        counts = subtokens.counts[self.codes]
        codes = subtokens.codes[concat_ranges(subtokens.offsets[self.codes], counts)]
        return TokenizedTexts(
            subtokens.vocabulary, codes, lengths_to_offsets(counts)[self.offsets]
        )


def tokenize_with_punctuation(texts: pa.Array) -> TokenizedTexts:
    """Split into lowercase alphanumeric tokens, keeping runs of punctuation and symbols as separate tokens."""
    return TokenizedTexts.of(texts).rewrite(r"[^\pL\pM\pN]+", r" \0 ")
