"""Substring deduplication: use recompression to remove every passage that occurred earlier in the corpus.

A word is removed if it lies in a window of ``width`` words that also occurs earlier, either in a document with
a smaller id or in the same document. Windows are matched against the original input, before any removal.

1. Find candidates. Recompress every text. If a long symbol occurred earlier, all its windows are confirmed
   duplicates. Each window also selects an anchor symbol and is unique if that symbol occurs nowhere else.
2. Verify. Compare the remaining candidate windows by a fingerprint of all their words.
3. Remove. Join the duplicate windows back to the texts and remove their words.
"""

import re
from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    col,
    collect_list,
    inline,
    lit,
    octet_length,
    sort_array,
    struct,
    when,
)

from tickbars.llm.arrays import (
    hash_combine,
    from_lists,
    lengths_to_segment_ids,
    concat_ranges,
    to_lists,
    window_hashes,
)
from tickbars.llm.occurrences import Occurrences, find_duplicate_occurrences
from tickbars.llm.recompression import select_anchors, recompress
from tickbars.llm.words import TokenizedTexts, select_texts, text_slices
from tickbars.workspace import materialize

MAX_WIDTH = 4096
TYPICAL_BYTES_PER_ANCHOR = 24
WORD_WITH_WHITESPACE = re.compile(rb"\S+\s*")
REMOVAL_RESULT_SCHEMA = "struct<text: string, n_words: long, n_removed: long, removed: array<struct<start: long, end: long>>>"


def _extract_symbol_occurrences(width: int, batch: pa.RecordBatch) -> Occurrences:
    """Return occurrences of anchors, which cover at most ``width`` windows each, and long symbols, which cover more."""
    words = TokenizedTexts.of(batch["text"])
    word_hashes = words.hashes()
    row_indices = words.owners()
    doc_ids = batch["doc_id"].to_numpy()

    def build_occurrences(
        names: np.ndarray,
        routing_keys: np.ndarray,
        starts: np.ndarray,
        counts: np.ndarray,
    ) -> Occurrences:
        return Occurrences(
            names,
            routing_keys,
            doc_ids[row_indices[starts]],
            starts - words.offsets[row_indices[starts]],
            counts,
        )

    symbols = recompress(word_hashes, words.offsets)
    names, starts, counts = select_anchors(
        word_hashes,
        symbols,
        concat_ranges(words.offsets[:-1], words.window_counts(width)),
        width,
    )
    long_symbols = symbols.take(
        np.flatnonzero(symbols.end - symbols.start >= 2 * width)
    )
    routing_keys = hash_combine(
        hash_combine(long_symbols.name, word_hashes[long_symbols.start]),
        word_hashes[long_symbols.end - 1],
    )
    return build_occurrences(names, names, starts, counts).followed_by(
        build_occurrences(
            long_symbols.name,
            routing_keys,
            long_symbols.start,
            long_symbols.end - long_symbols.start - width + 1,
        )
    )


def _extract_window_occurrences(width: int, batch: pa.RecordBatch) -> Occurrences:
    """Return occurrences of candidate windows (``suspect``) that are not already confirmed duplicates (``proven``)."""
    words = TokenizedTexts.of(batch["text"])
    needs_verification = np.zeros(len(words.codes), bool)
    for column, mask_value in (("suspect", True), ("proven", False)):
        offsets, spans = from_lists(batch[column])
        row_indices = lengths_to_segment_ids(np.diff(offsets))
        starts = spans.field("start").to_numpy()
        counts = np.clip(
            words.window_counts(width)[row_indices] - starts,
            0,
            spans.field("count").to_numpy(),
        )
        needs_verification[
            concat_ranges(words.offsets[row_indices] + starts, counts)
        ] = mask_value
    starts = np.flatnonzero(needs_verification)
    word_hashes = words.hashes()
    row_indices = words.owners()[starts]
    fingerprints = window_hashes(word_hashes, width)[starts]
    routing_keys = hash_combine(
        hash_combine(fingerprints, word_hashes[starts]), word_hashes[starts + width - 1]
    )
    doc_ids = batch["doc_id"].to_numpy()[row_indices]
    return Occurrences(
        fingerprints,
        routing_keys,
        doc_ids,
        starts - words.offsets[row_indices],
        np.ones_like(starts),
    )


def _remove_word_ranges(text: bytes, starts: np.ndarray, ends: np.ndarray) -> bytes:
    """Remove the words in the given ranges from ``text``, along with each word's trailing whitespace."""
    words = WORD_WITH_WHITESPACE.findall(text)
    retained_ranges = zip([0, *ends.tolist()], [*starts.tolist(), len(words)])
    return b"".join(
        b"".join(words[start:end]) for start, end in retained_ranges
    ).rstrip()


def _remove_repeated_spans(
    texts: pa.Array, repeats: pa.Array, width: int
) -> pa.StructArray:
    """Merge the windows in ``repeats``, which must be sorted by start, into word ranges and remove them."""
    offsets, spans = from_lists(repeats)
    row_prefix = lengths_to_segment_ids(np.diff(offsets)) << 32
    starts = row_prefix + spans.field("start").to_numpy()
    running_max_end = np.maximum.accumulate(
        starts + spans.field("count").to_numpy() + width - 1
    )
    is_boundary = np.ones(len(starts) + 1, bool)
    is_boundary[1:-1] = starts[1:] > running_max_end[:-1]
    starts, ends = (starts - row_prefix)[is_boundary[:-1]], (
        running_max_end - row_prefix
    )[is_boundary[1:]]
    offsets = np.flatnonzero(is_boundary).searchsorted(offsets)

    has_repeats = (np.diff(offsets) > 0) & np.asarray(texts.is_valid())
    span_slices = [
        slice(offsets[row], offsets[row + 1]) for row in np.flatnonzero(has_repeats)
    ]
    original_texts = texts.filter(has_repeats).cast(pa.large_binary()).to_pylist()
    deduplicated_texts = [
        _remove_word_ranges(text, starts[span_slice], ends[span_slice])
        for text, span_slice in zip(original_texts, span_slices)
    ]
    trimmed = pc.ascii_trim_whitespace(texts)
    n_words = pc.min_element_wise(
        pc.list_value_length(pc.ascii_split_whitespace(trimmed)),
        pc.binary_length(trimmed),
    )
    n_words = n_words.fill_null(0).to_numpy().astype(np.int64)
    row_indices = lengths_to_segment_ids(np.diff(offsets))
    starts, ends = np.minimum(starts, n_words[row_indices]), np.minimum(
        ends, n_words[row_indices]
    )
    columns = {
        "text": pc.replace_with_mask(
            texts, has_repeats, pa.array(deduplicated_texts, texts.type)
        ),
        "n_words": n_words,
        "n_removed": np.bincount(row_indices, ends - starts, len(texts)).astype(
            np.int64
        ),
        "removed": to_lists(
            offsets, pa.StructArray.from_arrays([starts, ends], ["start", "end"])
        ),
    }
    return pa.StructArray.from_arrays(columns.values(), list(columns))


def _collect_spans(condition: Column) -> Column:
    """Aggregate a document's window spans matching ``condition`` into a sorted array, bounded by its word count."""
    return sort_array(collect_list(when(condition, struct("start", "count"))))


def find_repeated_windows(docs: DataFrame, width: int) -> DataFrame:
    """Return ``repeats`` for documents that have any: spans of ``count`` previously seen windows from ``start``."""
    if not 1 <= width <= MAX_WIDTH:
        raise ValueError(f"width must lie between 1 and {MAX_WIDTH}")
    texts_df = select_texts(docs.dropna(subset=["doc_id"]))
    total_bytes = docs.agg(F.sum(octet_length("text"))).first()[0] or 0
    symbols_df = find_duplicate_occurrences(
        texts_df,
        partial(_extract_symbol_occurrences, width),
        total_bytes // TYPICAL_BYTES_PER_ANCHOR,
    )
    is_anchor = col("count") <= width
    is_repeat = col("later")
    spans_df = materialize(
        symbols_df.groupBy("doc_id").agg(
            _collect_spans(is_anchor).alias("suspect"),
            _collect_spans(~is_anchor & is_repeat).alias("proven"),
        )
    )
    num_candidates = (
        spans_df.select(inline("suspect")).agg(F.sum("count")).first()[0] or 0
    )
    candidates_df = texts_df.join(spans_df, "doc_id").sortWithinPartitions("doc_id")
    windows_df = find_duplicate_occurrences(
        candidates_df, partial(_extract_window_occurrences, width), num_candidates
    )
    repeats_df = (
        windows_df.filter(is_repeat)
        .drop("later")
        .unionByName(spans_df.select("doc_id", inline("proven")))
    )
    return materialize(
        repeats_df.groupBy("doc_id").agg(_collect_spans(lit(True)).alias("repeats"))
    )


def _with_removal_result(docs: DataFrame, width: int) -> DataFrame:
    """Return two structs per row: ``rest``, with all columns except ``text``, and ``cut``, with the removal result."""

    @arrow_udf(REMOVAL_RESULT_SCHEMA)
    def remove_spans(
        batches: Iterator[tuple[pa.Array, pa.Array]],
    ) -> Iterator[pa.Array]:
        for texts, repeats in batches:
            for row_slice in text_slices(texts):
                yield _remove_repeated_spans(
                    texts[row_slice], repeats[row_slice], width
                )

    texts_df = select_texts(docs, struct("*").dropFields("text").alias("rest"))
    joined_df = texts_df.join(find_repeated_windows(docs, width), "doc_id", "left")
    return joined_df.select("rest", remove_spans("text", "repeats").alias("cut"))


def find_repeats(docs: DataFrame, width: int = 20) -> DataFrame:
    """Return each row's ``doc_id``, deduplicated ``text``, ``n_words``, ``n_removed`` and ``removed`` word ranges.

    Texts without repeats are unchanged, and null texts stay null. Otherwise the remaining words keep their
    trailing whitespace, except at the end of the text; a text may become empty. Rows with a null ``doc_id``
    are excluded from matching and left unchanged. Rows that share an id are treated as one document and have
    the same word positions removed.
    """
    return _with_removal_result(docs.select("doc_id", "text"), width).select(
        "rest.doc_id", "cut.*"
    )


def remove_repeats(docs: DataFrame, width: int = 20) -> DataFrame:
    """Deduplicate each row's ``text`` as in ``find_repeats``, leaving all other columns unchanged."""
    columns = [
        (col("cut") if name == "text" else col("rest"))[name].alias(name)
        for name in docs.columns
    ]
    return _with_removal_result(docs, width).select(columns)
