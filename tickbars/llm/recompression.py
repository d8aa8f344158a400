"""Recompression (Jeż, 2015): locally consistent parsing of words into progressively longer symbols.

Each round replaces runs of one symbol, or pairs of a "left" and a "right" symbol, with new symbols. A symbol's
name is the hash of its parts and its side is one bit of that hash, so all tasks agree on both without a shared
dictionary. Identical passages can be parsed differently near their boundaries. Each symbol therefore stores its
context: the word range that determines it. Every occurrence of the context produces the same symbol.
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np

from tickbars.llm.arrays import hash_combine, run_offsets

LEVELS = 4
# Detecting run boundaries extends every symbol's context on both sides, so runs are compressed less often than pairs.
PAIR_ROUNDS_PER_LEVEL = 5


class Symbols(NamedTuple):
    """Symbols stored as parallel arrays. Each covers the words ``[start, end)`` and has context ``[low, high)``."""

    name: np.ndarray
    start: np.ndarray
    end: np.ndarray
    low: np.ndarray
    high: np.ndarray

    def take(self, indices: np.ndarray) -> Symbols:
        return Symbols(*(column[indices] for column in self))


def _extend_contexts(symbols: Symbols) -> tuple[np.ndarray, np.ndarray]:
    """Return each symbol's context bounds, extended to include the contexts of the previous and next symbols."""
    low = symbols.low.copy()
    high = symbols.high.copy()
    np.minimum(symbols.low[:-1], symbols.low[1:], out=low[1:])
    np.maximum(symbols.high[:-1], symbols.high[1:], out=high[:-1])
    low[:1], high[-1:] = -1, symbols.end[-1:] + 1
    return low, high


def _compress_runs(
    symbols: Symbols, is_continuation: np.ndarray
) -> tuple[Symbols, np.ndarray]:
    low, high = _extend_contexts(symbols)
    is_boundary = np.ones(len(low) + 1, bool)
    is_boundary[1:-1] = (symbols.name[1:] != symbols.name[:-1]) | ~is_continuation[
        symbols.start[1:]
    ]
    boundaries = np.flatnonzero(is_boundary)
    first, last = boundaries[:-1], boundaries[1:] - 1
    runs = Symbols(
        symbols.name[first],
        symbols.start[first],
        symbols.end[last],
        low[first],
        high[last],
    )
    new_indices = np.flatnonzero(last > first)
    runs.name[new_indices] = hash_combine(
        runs.name[new_indices], last[new_indices] - first[new_indices]
    )
    return runs, new_indices


def _compress_pairs(
    symbols: Symbols, is_continuation: np.ndarray, side_bit: int
) -> tuple[Symbols, np.ndarray]:
    is_left = symbols.name & np.uint64(1 << side_bit) != 0
    # A left symbol depends on the next symbol, and a right symbol on the previous one.
    low, high = _extend_contexts(symbols)
    low += (symbols.low - low) * is_left
    high -= (high - symbols.high) * ~is_left
    left_indices = np.flatnonzero(is_left[:-1] & ~is_left[1:])
    left_indices = left_indices[is_continuation[symbols.end[left_indices]]]
    keep_mask = np.ones(len(low), bool)
    keep_mask[left_indices + 1] = False
    pairs = symbols._replace(low=low, high=high).take(np.flatnonzero(keep_mask))
    new_indices = left_indices - np.arange(len(left_indices))
    pairs.name[new_indices] = hash_combine(
        symbols.name[left_indices], symbols.name[left_indices + 1]
    )
    pairs.end[new_indices] = symbols.end[left_indices + 1]
    return pairs, new_indices


def recompress(word_hashes: np.ndarray, offsets: np.ndarray) -> Symbols:
    """Recompress hashed words and return all new symbols in creation order. No symbol crosses a text boundary."""
    is_continuation = np.ones(len(word_hashes) + 1, bool)
    is_continuation[offsets] = False
    positions = np.arange(len(word_hashes), dtype=np.int32)
    symbols = Symbols(word_hashes, positions, positions + 1, positions, positions + 1)
    created_symbols = []
    for level in range(LEVELS):
        symbols, new_indices = _compress_runs(symbols, is_continuation)
        created_symbols.append(symbols.take(new_indices))
        for pair_round in range(PAIR_ROUNDS_PER_LEVEL):
            symbols, new_indices = _compress_pairs(
                symbols, is_continuation, level * PAIR_ROUNDS_PER_LEVEL + pair_round
            )
            created_symbols.append(symbols.take(new_indices))
    return Symbols(*map(np.concatenate, zip(*created_symbols)))


def _apply_range_max(
    values: np.ndarray, starts: np.ndarray, lengths: np.ndarray, baseline: np.ndarray
) -> np.ndarray:
    """Return, for each position, the maximum of ``baseline`` and all values whose range covers that position."""
    maxima = np.zeros(len(baseline), np.int64)
    for level in reversed(range(int(lengths.max(initial=1)).bit_length())):
        # Reverse sparse table: each entry represents the block starting at its index, and two blocks cover a range.
        block_size = 1 << level
        maxima[block_size:] = np.maximum(maxima[block_size:], maxima[:-block_size])
        range_indices = np.flatnonzero(lengths >> level == 1)
        np.maximum.at(maxima, starts[range_indices], values[range_indices])
        np.maximum.at(
            maxima,
            starts[range_indices] + lengths[range_indices] - block_size,
            values[range_indices],
        )
    return np.maximum(maxima, baseline)


def select_anchors(
    word_hashes: np.ndarray, symbols: Symbols, window_starts: np.ndarray, width: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Select one anchor symbol for each window of ``width`` words, based only on the words in that window.

    Candidates are the symbols whose context lies inside the window, with its first word as the fallback, so
    identical windows get the same anchor name. Symbols long enough to be rare are preferred, then those that many
    windows can share. Returns each anchor's name, the first window that selected it, and the number of windows
    from that one through the last that selected it.
    """
    fits_window = (
        (symbols.high - symbols.low <= width)
        & (symbols.low >= 0)
        & (symbols.high <= len(word_hashes))
    )
    symbols = symbols.take(np.flatnonzero(fits_window))
    names = np.concatenate([word_hashes, symbols.name])
    slack = width - (symbols.high - symbols.low)
    scores = (
        np.minimum(symbols.end - symbols.start, max(2, width // 3)).astype(np.int64)
        * width
        + slack
    )
    scores = scores << 8 | (symbols.name >> 56).astype(np.int64)
    first_window = np.maximum(symbols.high - width, 0)
    rank_keys = scores << 32 | np.arange(len(word_hashes), len(names))
    window_anchors = (
        _apply_range_max(
            rank_keys,
            first_window,
            symbols.low - first_window + 1,
            np.arange(len(word_hashes)),
        )[window_starts]
        & 0xFFFFFFFF
    )

    run_bounds = run_offsets(window_anchors)
    anchors = window_anchors[run_bounds[:-1]]
    span_starts = np.full(len(names), len(word_hashes))
    span_ends = np.zeros(len(names), np.int64)
    np.minimum.at(span_starts, anchors, window_starts[run_bounds[:-1]])
    np.maximum.at(span_ends, anchors, window_starts[run_bounds[1:] - 1] + 1)
    anchors = anchors[span_starts[anchors] == window_starts[run_bounds[:-1]]]
    return (
        names[anchors],
        span_starts[anchors],
        span_ends[anchors] - span_starts[anchors],
    )
