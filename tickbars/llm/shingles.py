"""Build word shingle sets as sorted arrays of 64-bit hashes and compare them by Jaccard similarity."""

from fractions import Fraction
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from tickbars.llm.arrays import (
    hash_combine,
    from_lists,
    lengths_to_offsets,
    lengths_to_segment_ids,
    concat_ranges,
    window_hashes,
)
from tickbars.llm.words import TokenizedTexts

SIGNATURE_BITS_PER_SHINGLE = 4


def build_shingle_sets(texts: pa.Array, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Return the offsets and sorted, distinct shingle hashes of each text after ASCII lowercasing.

    A text with fewer than ``width`` words produces one shingle, and a text with no words produces none.
    """
    words = TokenizedTexts.of(pc.ascii_lower(texts))
    word_hashes = words.hashes()
    word_counts = words.counts
    starts = words.offsets[:-1]
    window_counts = words.window_counts(width)
    offsets = lengths_to_offsets(np.maximum(window_counts, word_counts > 0))
    shingles = np.zeros(offsets[-1], np.uint64)
    shingles[concat_ranges(offsets[:-1], window_counts)] = window_hashes(
        word_hashes, width
    )[concat_ranges(starts, window_counts)]
    for index in range(width - 1):
        short_rows = np.flatnonzero((index < word_counts) & (word_counts < width))
        shingles[offsets[short_rows]] = hash_combine(
            shingles[offsets[short_rows]], word_hashes[starts[short_rows] + index]
        )
    shingles = shingles.view(np.int64)
    for start, end in pairwise(offsets.tolist()):
        shingles[start:end].sort()
    duplicate_indices = np.setdiff1d(
        np.flatnonzero(shingles[1:] == shingles[:-1]) + 1, offsets
    )
    return offsets - duplicate_indices.searchsorted(offsets), np.delete(
        shingles, duplicate_indices
    )


class ShingleTile:
    """Non-empty shingle sets of similar size, each with a bitmap signature in which every shingle sets one bit."""

    def __init__(self, shingle_sets: pa.ChunkedArray | pa.Array, threshold: Fraction):
        self._threshold = threshold
        self._offsets, shingles = from_lists(shingle_sets)
        self._shingles = shingles.to_numpy()
        self.sizes = np.diff(self._offsets)
        num_blocks = int(self.sizes.max()) * SIGNATURE_BITS_PER_SHINGLE // 64 + 1
        block_indices, bit_indices = np.divmod(
            self._shingles.view(np.uint64) % np.uint64(64 * num_blocks), np.uint64(64)
        )
        self._signatures = np.zeros((len(self.sizes), num_blocks), np.uint64)
        np.bitwise_or.at(
            self._signatures,
            (lengths_to_segment_ids(self.sizes), block_indices),
            np.uint64(1) << bit_indices,
        )

    def _enough(self, overlap: np.ndarray, total_size: np.ndarray) -> np.ndarray:
        return (
            overlap * self._threshold.denominator
            >= (total_size - overlap) * self._threshold.numerator
        )

    def overlap_bound(self, query: int, candidates: np.ndarray) -> np.ndarray:
        """Return an upper bound on each intersection size. Each differing bit implies a shingle in only one set."""
        hamming_distance = np.bitwise_count(
            self._signatures[candidates] ^ self._signatures[query]
        ).sum(axis=1, dtype=np.int64)
        min_size = np.minimum(self.sizes[query], self.sizes[candidates])
        return np.minimum(
            min_size,
            (self.sizes[query] + self.sizes[candidates] - hamming_distance) // 2,
        )

    def overlap(self, query: int, candidates: np.ndarray) -> np.ndarray:
        """Return the exact intersection size of the query set with each candidate set."""
        query_shingles = self._shingles[self._offsets[query] : self._offsets[query + 1]]
        candidate_shingles = self._shingles[
            concat_ranges(self._offsets[candidates], self.sizes[candidates])
        ]
        is_shared = (
            query_shingles.take(
                query_shingles.searchsorted(candidate_shingles), mode="clip"
            )
            == candidate_shingles
        )
        return np.add.reduceat(
            is_shared, lengths_to_offsets(self.sizes[candidates])[:-1], dtype=np.int64
        )

    def similar(
        self, query: int, candidates: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the candidates whose Jaccard similarity to ``query`` meets the threshold, and their similarities."""
        candidates = candidates[
            self._enough(
                self.overlap_bound(query, candidates),
                self.sizes[query] + self.sizes[candidates],
            )
        ]
        if not len(candidates):
            return candidates, np.empty(0)
        overlap = self.overlap(query, candidates)
        total_size = self.sizes[query] + self.sizes[candidates]
        is_match = self._enough(overlap, total_size)
        return candidates[is_match], (overlap / (total_size - overlap))[is_match]
