"""SentencePiece BPE encoding with seeded merge dropout (Provilkov, Emelianenko and Voita, 2020), and decoding.

A text is first split into characters. A priority queue (``agenda``) holds every adjacent pair that forms a piece.
The highest-scoring pair, leftmost on ties, is popped and merged unless dropout skips it. That decision hashes the
seed, document, position and piece, so task retries are deterministic and another seed gives another segmentation.

Models must have byte fallback and leave text unnormalised so that decoding is lossless.
"""

import heapq
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql.functions import arrow_udf, lit, make_valid_utf8, xxhash64
from sentencepiece import SentencePieceProcessor

from tickbars.llm.arrays import hash_combine, from_lists, lengths_to_offsets, to_lists
from tickbars.llm.words import code_points, text_slices, sanitize_utf8

SPACE_MARK = "▁"
SLICE_BYTES = 512 * 1024
# Rescanning a segment for each best merge takes quadratic time, so longer segments use a heap.
MAX_SCAN_LENGTH = 96
NO_MERGE = 1 << 62
POSITION_MASK = (1 << 32) - 1


class PieceModel:
    """The vocabulary of a SentencePiece BPE model as lookup tables."""

    def __init__(self, model_file: str):
        model = SentencePieceProcessor(model_file=model_file)
        pieces = [model.id_to_piece(piece_id) for piece_id in range(len(model))]
        self.size = len(pieces)
        self.unknown = model.unk_id()
        self.byte_ids = np.array(
            [model.piece_to_id(f"<0x{byte:02X}>") for byte in range(256)], np.int32
        )
        probe = " A  ﬁ\n"
        if (
            self.unknown in self.byte_ids
            or model.normalize(probe).replace(SPACE_MARK, " ") != f" {probe}"
        ):
            raise ValueError(
                f"{model_file} must have byte fallback and a dummy prefix, and must not normalise text"
            )
        special_checks = (
            model.is_control,
            model.is_unknown,
            model.is_byte,
            model.is_unused,
        )
        vocab = {
            piece.replace(SPACE_MARK, " "): piece_id
            for piece_id, piece in enumerate(pieces)
            if not any(check(piece_id) for check in special_checks)
        }
        id_to_bytes = {piece_id: text.encode() for text, piece_id in vocab.items()}
        id_to_bytes |= {
            piece_id: bytes([byte]) for byte, piece_id in enumerate(self.byte_ids)
        }
        self.spellings = pa.array(
            [id_to_bytes.get(piece_id, b"") for piece_id in range(self.size)]
        )
        self.lengths = np.array([len(piece) for piece in pieces], np.int32)
        # The priority key of a merge into each piece, without the position bits. Equal scores get equal keys.
        self.keys = (
            np.unique(
                [-model.get_score(i) for i in range(self.size)], return_inverse=True
            )[1]
            << 32
        )
        self.keys[self.unknown] = NO_MERGE

        char_to_id = {
            ord(text): piece_id for text, piece_id in vocab.items() if len(text) == 1
        }
        self.character_ids = np.full(max(char_to_id) + 2, self.unknown, np.int32)
        self.character_ids[list(char_to_id)] = list(char_to_id.values())
        splits = [(text[:i], text[i:]) for text in vocab for i in range(1, len(text))]
        # Include characters that are adjacent within some piece, even if the pair is not itself a piece.
        pairs = {(left[-1], right[0]): self.unknown for left, right in splits}
        pairs |= {(left, right): vocab[left + right] for left, right in splits}
        pairs = {
            pair: piece_id
            for pair, piece_id in pairs.items()
            if pair[0] in vocab and pair[1] in vocab
        }
        self._pairs = pd.Index(
            [vocab[left] * self.size + vocab[right] for left, right in pairs]
        )
        self._merged = np.array([*pairs.values(), self.unknown], np.int32)

    def look_up(
        self, left: np.ndarray, right: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return each pair's merged piece id, or ``unknown``, and whether the pair is in the lookup table."""
        index = self._pairs.get_indexer(left.astype(np.int64) * self.size + right)
        return self._merged[index], index >= 0


class _Segmentation:
    """The BPE symbols of a batch of texts, each stored at the position of its first character.

    Merges cannot span two characters that are never adjacent in any piece. The segments between such boundaries
    therefore have independent merge queues, and their next merges can be applied in one vectorised step.
    """

    def __init__(
        self, model: PieceModel, texts: pa.Array, keys: np.ndarray, dropout: float
    ):
        self.model = model
        self.skip_below = int(dropout * (1 << 53))
        texts = texts.cast(pa.string())
        prefixed = pc.if_else(
            pc.equal(texts, ""), texts, pc.binary_join_element_wise(" ", texts, "")
        )
        self.offsets, self.characters = code_points(prefixed.fill_null(""))
        positions = np.arange(len(self.characters) + 1)
        self.draw_keys = (
            np.repeat(keys - self.offsets[:-1], np.diff(self.offsets)) + positions[:-1]
        )
        self.symbols = model.character_ids.take(self.characters, mode="clip")
        self.previous = positions - 1
        self.offered = np.zeros(len(self.symbols), np.int32)
        self.attached = np.zeros(len(positions), bool)
        self.offered[:-1], self.attached[1:-1] = model.look_up(
            self.symbols[:-1], self.symbols[1:]
        )
        self.attached[self.offsets] = False
        self.offered[~self.attached[1:]] = model.unknown
        self.agenda = np.append(model.keys[self.offered], NO_MERGE) | positions

    def _take_off(self, starts: np.ndarray) -> np.ndarray:
        """Dequeue the pairs at ``starts`` and merge those not dropped out. Return the start positions of new pairs."""
        self.agenda[starts] = NO_MERGE
        starts = starts[
            hash_combine(self.draw_keys[starts], self.offered[starts]) >> 11
            >= self.skip_below
        ]
        removed = starts + self.model.lengths[self.symbols[starts]]
        merged_ids = self.offered[starts]
        self.symbols[starts], self.symbols[removed], self.agenda[removed] = (
            merged_ids,
            -1,
            NO_MERGE,
        )
        next_starts = starts + self.model.lengths[merged_ids]
        self.previous[next_starts] = starts
        right = np.concatenate([starts, next_starts])
        right = right[self.attached[right]]
        left = self.previous[right]
        self.offered[left] = merged_ids = self.model.look_up(
            self.symbols[left], self.symbols[right]
        )[0]
        self.agenda[left] = self.model.keys[merged_ids] | left
        return left

    def merge_all(self) -> None:
        boundaries = np.flatnonzero(~self.attached)
        segments = np.column_stack([boundaries[:-1], boundaries[1:]])
        is_long = np.diff(boundaries) > MAX_SCAN_LENGTH
        for start, end in segments[is_long]:
            heap = np.sort(self.agenda[start:end]).tolist()
            while (min_key := heapq.heappop(heap)) < NO_MERGE:
                if self.agenda[min_key & POSITION_MASK] == min_key:
                    for key in self.agenda[
                        self._take_off(np.array([min_key & POSITION_MASK]))
                    ].tolist():
                        heapq.heappush(heap, key)
        segments = segments[~is_long]
        while len(segments):
            min_key = np.minimum.reduceat(self.agenda, segments.ravel())[::2]
            segments = segments.compress(min_key < NO_MERGE, axis=0)
            self._take_off(min_key[min_key < NO_MERGE] & POSITION_MASK)

    def piece_ids(self) -> pa.ListArray:
        """Return each text's piece ids, using byte fallback for out-of-vocabulary characters."""
        is_unknown = self.symbols == self.model.unknown
        unknown_chars = self.characters[is_unknown]
        token_counts = (self.symbols >= 0).astype(np.int64)
        token_counts[is_unknown] = np.searchsorted(
            [0, 0x80, 0x800, 0x10000], unknown_chars, side="right"
        )
        ids = np.repeat(self.symbols, token_counts)
        utf8_bytes = np.frombuffer(
            unknown_chars.tobytes().decode("utf-32-le").encode(), np.uint8
        )
        ids[ids == self.model.unknown] = self.model.byte_ids[utf8_bytes]
        return to_lists(lengths_to_offsets(token_counts)[self.offsets], ids)


def encode(
    model: PieceModel,
    text: str = "text",
    key: str = "doc_id",
    dropout: float = 0.1,
    seed: int = 0,
) -> Column:
    """Encode the column ``text`` as piece ids, skipping each merge with probability ``dropout``.

    Without dropout the ids match SentencePiece's, except that a literal U+2581 is encoded as bytes so that it
    does not decode to a space. An empty text gives an empty array and a null text gives null. Rows with the same
    text and ``key``, which may be null, get the same ids.
    """
    if not 0 <= dropout <= 1:
        raise ValueError("dropout must lie between 0 and 1")

    @arrow_udf("array<int>")
    def piece_ids(batches: Iterator[tuple[pa.Array, pa.Array]]) -> Iterator[pa.Array]:
        for texts, keys in batches:
            for rows in text_slices(texts, SLICE_BYTES):
                segmentation = _Segmentation(
                    model, texts[rows], keys[rows].to_numpy(), dropout
                )
                segmentation.merge_all()
                yield pc.if_else(texts[rows].is_valid(), segmentation.piece_ids(), None)

    return piece_ids(sanitize_utf8(text), xxhash64(lit(seed), key))


def decode(model: PieceModel, ids: Column | str) -> Column:
    """Decode piece ids to text. A null array gives null; control, unknown, null and out-of-range ids are skipped.

    Invalid UTF-8 bytes are replaced with U+FFFD.
    """
    piece_bytes = model.spellings
    unk_id = model.unknown

    @arrow_udf("binary")
    def decode_to_bytes(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for id_lists in (
            batch[start : start + 500]
            for batch in batches
            for start in range(0, len(batch), 500)
        ):
            offsets, flat_ids = from_lists(id_lists)
            flat_ids = flat_ids.fill_null(unk_id).to_numpy()
            parts = piece_bytes.take(
                np.where(
                    (flat_ids >= 0) & (flat_ids < len(piece_bytes)), flat_ids, unk_id
                )
            )
            texts = pc.if_else(
                id_lists.is_valid(), pc.binary_join(to_lists(offsets, parts), b""), None
            )
            yield pc.if_else(
                pc.starts_with(texts, " "),
                pc.binary_replace_slice(texts, 0, 1, ""),
                texts,
            )

    return make_valid_utf8(decode_to_bytes(ids).cast("string"))
