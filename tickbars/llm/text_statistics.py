"""Per-row text statistics computed with built-in Spark expressions, without shuffles or Python UDFs."""

from collections.abc import Callable, Iterable

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_distinct,
    arrays_zip,
    coalesce,
    concat_ws,
    flatten,
    get,
    inline,
    least,
    length,
    lit,
    regexp_count,
    regexp_extract_all,
    sequence,
    size,
    sort_array,
    split,
    struct,
    transform,
    when,
)

WORD_PATTERN = r"[^\x20\x09-\x0D]+"
SYMBOL_PATTERN = r"[#*$%&|<>]"
REPEAT_WINDOW = 3


def _let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return ``body(value)``, evaluating ``value`` only once even if ``body`` uses it inside a lambda."""
    return transform(array(value), body)[0]


def _count_repeat_words(words: Column) -> Column:
    """Count the words covered by windows that occur more than once. Sorting makes duplicate windows adjacent."""
    num_windows = size(words) - (REPEAT_WINDOW - 1)
    word_fields = [f"word_{shift}" for shift in range(REPEAT_WINDOW)]
    shifted_words = [
        F.slice(words, shift + 1, num_windows).alias(name)
        for shift, name in enumerate(word_fields)
    ]
    windows = sort_array(
        arrays_zip(*shifted_words, sequence(lit(1), num_windows).alias("start"))
    )

    def find_duplicate_starts(sorted_windows: Column) -> Column:
        def equals_next(index: Column) -> Column:
            first_matches, second_matches, third_matches = (
                sorted_windows[index][name] == sorted_windows[index + 1][name]
                for name in word_fields
            )
            return third_matches & second_matches & first_matches

        duplicate_indices = F.filter(sequence(lit(0), num_windows - 2), equals_next)
        return flatten(
            transform(
                duplicate_indices,
                lambda index: array(
                    sorted_windows[index].start, sorted_windows[index + 1].start
                ),
            )
        )

    def count_covered_words(starts: Column) -> Column:
        gaps = transform(starts, lambda start, index: get(starts, index + 1) - start)
        return aggregate(
            gaps, lit(0), lambda total, gap: total + least(gap, lit(REPEAT_WINDOW))
        )

    return when(
        num_windows >= 2,
        _let(sort_array(_let(windows, find_duplicate_starts)), count_covered_words),
    ).otherwise(0)


def text_statistics(text: Column, stat_names: Iterable[str]) -> Column:
    """Return a Spark generator that yields one row of the requested statistics as longs. Null text counts as empty.

    Available statistics: ``n_words``, ``n_distinct_words``, ``word_chars`` (code points in words), ``n_symbols``,
    ``n_capitals``, ``n_non_letters`` (within words), ``n_lines`` (non-blank lines), ``n_dup_lines`` (non-blank lines
    that duplicate an earlier one) and ``n_repeat_words`` (words in three-word windows that occur more than once).

    A generator is evaluated only once, because Spark cannot inline it into filters on its columns. Column
    pruning does not apply to it either, so request only the statistics you need.
    """
    text = coalesce(text.cast("string"), lit(""))

    def compute_statistics(parsed_text: Column) -> Column:
        columns = {
            "n_words": size(parsed_text.words),
            "word_chars": length(concat_ws("", parsed_text.words)),
            "n_symbols": regexp_count(text, lit(SYMBOL_PATTERN)),
            "n_dup_lines": size(parsed_text.lines)
            - size(array_distinct(parsed_text.lines)),
            "n_repeat_words": _count_repeat_words(parsed_text.words),
            "n_distinct_words": size(array_distinct(parsed_text.words)),
            "n_capitals": regexp_count(text, lit(r"\p{Lu}")),
            "n_non_letters": regexp_count(text, lit(r"[^\p{L}\p{M}\s]")),
            "n_lines": size(parsed_text.lines),
        }
        return struct(
            *[
                columns[name].cast("long").alias(name)
                for name in dict.fromkeys(stat_names)
            ]
        )

    words = regexp_extract_all(text, lit(WORD_PATTERN), 0)
    lines = F.filter(split(text, "\n"), lambda line: line.rlike(WORD_PATTERN))
    return inline(
        transform(
            array(struct(words.alias("words"), lines.alias("lines"))),
            compute_statistics,
        )
    )
