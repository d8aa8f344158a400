"""Identify languages by words first, backing off to character n-grams (Jauhiainen, Lindén and Jauhiainen, 2016).

A word in any language's vocabulary is scored by its log frequency in each language. An out-of-vocabulary word is
scored by the mean log frequency of its longest known n-grams. A text's score is the sum of its word scores.
"""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf, col, log

from tickbars.llm.arrays import (
    hash_combine,
    lengths_to_segment_ids,
    concat_ranges,
    run_offsets,
    window_hashes,
)
from tickbars.llm.words import (
    TokenizedTexts,
    code_points,
    hash_strings,
    map_texts,
    text_slices,
    sanitize_utf8,
)
from tickbars.workspace import materialize

UNDETERMINED = "und"
WHOLE_WORD = 0
MAX_NGRAM_LENGTH = 4
WORD_SLICE_BYTES = 512 * 1024


def _extract_words(texts: pa.Array) -> TokenizedTexts:
    """Tokenize texts into lower-case words that start with a letter and contain only letters and combining marks."""
    return TokenizedTexts.of(texts).rewrite(r"^\PL+|[^\pL\pM]\PL*", " ")


def _extract_features(words: pa.Array, length: int) -> tuple[np.ndarray, np.ndarray]:
    """Return the word index and hash of each n-gram of the space-padded words, or of each word for ``WHOLE_WORD``."""
    if length == WHOLE_WORD:
        return np.arange(len(words)), hash_strings(words).view(np.int64)
    offsets, characters = code_points(
        pc.binary_join_element_wise("", words.cast(pa.string()), "", " ")
    )
    counts = np.maximum(np.diff(offsets) - length + 1, 0)
    hashes = window_hashes(characters, length)[concat_ranges(offsets[:-1], counts)]
    return lengths_to_segment_ids(counts), hash_combine(hashes, length).view(np.int64)


@dataclass(frozen=True)
class LanguageModel:
    """A sparse feature-by-language matrix of log frequencies, relative to the log frequency of unseen features.

    Stored in CSR layout: ``features[i]`` has the ``language`` and ``gain`` entries in ``offsets[i]:offsets[i + 1]``.
    """

    languages: list[str]
    features: pd.Index
    offsets: np.ndarray
    language: np.ndarray
    gain: np.ndarray

    def word_scores(self, words: pa.Array) -> np.ndarray:
        """Return a score matrix with one row per language and one column per word."""
        scores = np.zeros((len(self.languages), len(words)))
        unscored = np.arange(len(words))
        for length in (WHOLE_WORD, *range(MAX_NGRAM_LENGTH, 0, -1)):
            segment_ids, hashes = _extract_features(words.take(unscored), length)
            rows = self.features.get_indexer(hashes)
            word_ids = unscored[segment_ids[rows >= 0]]
            rows = rows[rows >= 0]
            hits = np.bincount(word_ids, minlength=len(words))
            sizes = self.offsets[rows + 1] - self.offsets[rows]
            word_ids = np.repeat(word_ids, sizes)
            entry = concat_ranges(self.offsets[rows], sizes)
            np.add.at(
                scores.ravel(),
                self.language[entry] * len(words) + word_ids,
                self.gain[entry] / hits[word_ids],
            )
            unscored = unscored[hits[unscored] == 0]
        return scores

    def identify(self, texts: pa.Array) -> pa.StructArray:
        words = _extract_words(texts)
        predictions = np.full(len(texts), len(self.languages))
        confidence = np.zeros(len(texts))
        if self.languages and (has_words := words.counts > 0).any():
            starts = words.offsets[:-1][has_words]
            totals = np.array(
                [
                    np.add.reduceat(row[words.codes], starts)
                    for row in self.word_scores(words.vocabulary)
                ]
            )
            predictions[has_words] = totals.argmax(axis=0)
            # The words of a text are not independent, so divide scores by the square root of the word count.
            confidence[has_words] = 1 / np.exp(
                (totals - totals.max(axis=0)) / np.sqrt(words.counts[has_words])
            ).sum(axis=0)
        labels = pa.array([*self.languages, UNDETERMINED]).take(predictions)
        return pa.StructArray.from_arrays([labels, confidence], ["lang_pred", "score"])


def _count_words(batch: pa.RecordBatch) -> dict:
    words = _extract_words(batch["text"])
    languages = batch["lang"].dictionary_encode()
    pairs = (
        np.repeat(languages.indices.to_numpy().astype(np.int64), words.counts) << 32
        | words.codes
    )
    pairs, counts = np.unique(pairs, return_counts=True)
    lang_ids, word_ids = np.divmod(pairs, 1 << 32)
    return {
        "lang": languages.dictionary.take(lang_ids),
        "text": words.vocabulary.take(word_ids),
        "count": counts,
    }


def _count_features(words: pa.RecordBatch) -> dict:
    languages = words["lang"].dictionary_encode()
    tables = []
    for length in range(WHOLE_WORD, MAX_NGRAM_LENGTH + 1):
        rows, hashes = _extract_features(words["text"], length)
        columns = [
            languages.indices.take(rows),
            np.full(len(rows), length),
            hashes,
            words["count"].take(rows),
        ]
        tables.append(pa.table(columns, ["lang", "length", "feature", "count"]))
    grouped = pa.concat_tables(tables).group_by(
        ["lang", "length", "feature"], use_threads=False
    )
    sums = grouped.aggregate([("count", "sum")]).rename_columns({"count_sum": "count"})
    columns = {name: sums[name].combine_chunks() for name in tables[0].column_names}
    return columns | {"lang": languages.dictionary.take(columns["lang"])}


def fit_languages(docs: DataFrame, min_frequency: float = 2e-6) -> LanguageModel:
    """Fit a model from the word and n-gram counts of every ``text`` whose ``lang`` is not null.

    Features are kept if their relative frequency within a language and length exceeds ``min_frequency``; all
    others are treated as having that frequency. The model therefore has fewer than ``1 / min_frequency`` entries
    per language and length, regardless of corpus size.
    """
    labelled = docs.select(
        sanitize_utf8().alias("text"), col("lang").cast("string")
    ).dropna()
    partials = map_texts(labelled, _count_words, "lang string, text string, count long")
    words = partials.groupBy("lang", "text").agg(F.sum("count").alias("count"))
    partials = map_texts(
        words,
        _count_features,
        "lang string, length long, feature long, count long",
        WORD_SLICE_BYTES,
    )
    counts = materialize(
        partials.groupBy("lang", "length", "feature").agg(F.sum("count").alias("count"))
    )
    totals = materialize(
        counts.groupBy("lang", "length").agg(F.sum("count").alias("total"))
    )
    gain = log(col("count") / col("total") / min_frequency)
    entries = (
        counts.join(totals, ["lang", "length"])
        .filter(gain > 0)
        .select("feature", "lang", gain.alias("gain"))
    )
    entries = entries.toArrow().sort_by("feature")

    sort_keys = (
        totals.filter(col("length") == WHOLE_WORD)
        .select(-col("total"), "lang")
        .collect()
    )
    languages = [language for _, language in sorted(sort_keys)]
    features = entries["feature"].to_numpy()
    offsets = run_offsets(features)
    lang_ids = (
        pc.index_in(entries["lang"], pa.array(languages, pa.string()))
        .to_numpy()
        .astype(np.int64)
    )
    return LanguageModel(
        languages,
        pd.Index(features[offsets[:-1]]),
        offsets,
        lang_ids,
        entries["gain"].to_numpy(),
    )


def identify_language(model: LanguageModel, text: str = "text") -> Column:
    """Return a struct of ``lang_pred`` and its ``score`` between 0 and 1, predicted from the full ``text`` value.

    A text that is null or has no letters gets ``und`` with score 0, as does every text if the model has no languages.
    Ties, such as for an unseen script, resolve to the language with the most training words.
    """

    @arrow_udf("struct<lang_pred: string, score: double>")
    def identify(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in batches:
            for rows in text_slices(texts):
                yield model.identify(texts[rows])

    return identify(sanitize_utf8(text))
