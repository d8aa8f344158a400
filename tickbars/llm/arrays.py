"""NumPy helpers for ragged arrays stored as flat values with per-document offsets."""

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

# The increment and the two multipliers of the SplitMix64 generator.
_INCREMENT = np.uint64(0x9E3779B97F4A7C15)
_FIRST_MULTIPLIER = np.uint64(0xBF58476D1CE4E5B9)
_SECOND_MULTIPLIER = np.uint64(0x94D049BB133111EB)


def hash_combine(left: np.ndarray, right: np.ndarray | int) -> np.ndarray:
    """Compute a 64-bit hash of each ordered pair of integers. Deterministic across processes."""
    mixed = left.astype(np.uint64, copy=False) * _INCREMENT
    mixed += np.asarray(right).astype(np.uint64, copy=False)
    mixed ^= mixed >> 30
    mixed *= _FIRST_MULTIPLIER
    mixed ^= mixed >> 27
    mixed *= _SECOND_MULTIPLIER
    mixed ^= mixed >> 31
    return mixed


def window_hashes(values: np.ndarray, width: int) -> np.ndarray:
    """Hash each sliding window of ``width`` values by repeatedly doubling the window size."""
    current_width = 1
    while current_width < width:
        step = min(current_width, width - current_width)
        values = hash_combine(values[:-step], values[step:])
        current_width += step
    return values


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Convert segment lengths to start offsets, followed by the total length."""
    offsets = np.zeros(len(lengths) + 1, np.int64)
    np.cumsum(lengths, out=offsets[1:])
    return offsets


def lengths_to_segment_ids(lengths: np.ndarray) -> np.ndarray:
    """Return the segment index of each element, given the segment lengths."""
    return np.repeat(np.arange(len(lengths)), lengths)


def concat_ranges(starts: np.ndarray | int, lengths: np.ndarray) -> np.ndarray:
    """Concatenate the ranges ``start, ..., start + length - 1``."""
    offsets = lengths_to_offsets(lengths)
    return np.repeat(starts - offsets[:-1], lengths) + np.arange(offsets[-1])


def run_offsets(values: np.ndarray) -> np.ndarray:
    """Return the start offset of each run of equal values, followed by the total length."""
    is_boundary = np.ones(len(values) + 1, bool)
    is_boundary[1:-1] = values[1:] != values[:-1]
    return np.flatnonzero(is_boundary)


def to_lists(offsets: np.ndarray, values: np.ndarray | pa.Array) -> pa.ListArray:
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), values)


def from_lists(lists: pa.Array | pa.ChunkedArray) -> tuple[np.ndarray, pa.Array]:
    """Return the offsets and flattened values of a list column. Null lists are treated as empty."""
    if isinstance(lists, pa.ChunkedArray):
        lists = lists.combine_chunks()
    return (
        lengths_to_offsets(lists.value_lengths().fill_null(0).to_numpy()),
        lists.flatten(),
    )


def to_binary(offsets: np.ndarray, values: np.ndarray) -> pa.BinaryArray:
    """Build a binary array with one row per segment, without copying ``values``."""
    buffers = (offsets * values.itemsize).astype(np.int32), values
    return pa.Array.from_buffers(
        pa.binary(), len(offsets) - 1, [None, *map(pa.py_buffer, buffers)]
    )


def from_binary(column: pa.ChunkedArray, dtype: type[np.number]) -> np.ndarray:
    """Decode a binary column into a flat array of ``dtype``. The column must not contain nulls."""
    rows = to_lists(
        np.array([0, len(column)]), column.cast(pa.binary()).combine_chunks()
    )
    return np.frombuffer(pc.binary_join(rows, b"")[0].as_buffer(), dtype)
