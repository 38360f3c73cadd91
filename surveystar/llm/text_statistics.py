"""Counts and ratios that tell prose from junk, as native expressions over a whole text."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F

from surveystar.llm.expressions import let, index_range, split_words

# Each ratio that the quality models may use, with its numerator and denominator.
RATIOS = {
    "mean_word_length": ("word_chars", "n_words"),
    "symbol_share": ("n_symbols", "word_chars"),
    "punctuation_share": ("n_punctuation", "word_chars"),
    "capital_share": ("n_capitals", "word_chars"),
    "digit_share": ("n_digits", "word_chars"),
    "duplicate_line_share": ("n_dup_lines", "n_lines"),
    "repeated_word_share": ("n_repeat_words", "n_words"),
    "distinct_word_share": ("n_distinct_words", "n_words"),
    "lines_per_word": ("n_lines", "n_words"),
}

_WINDOW_WORDS = 3

# Few characters are anything but small letters and blanks. One scan finds those, and the classes are counted in them.
_NON_LOWERCASE_PATTERN = r"[^a-z ]+"
_CHARACTER_CLASSES = {
    "n_symbols": "#*$%&|<>",
    "n_punctuation": r"\p{P}\p{S}",
    "n_capitals": r"\p{Lu}",
    "n_digits": r"\p{Nd}",
}


def text_counts(text: Column) -> Column:
    """A struct of bigint counts over a non-null text, whose words are separated by ASCII white space.

    - ``n_words``, ``n_distinct_words``, and ``word_chars``, the code points in words.
    - ``n_symbols`` (any of ``#*$%&|<>``), ``n_punctuation`` (with all symbols), ``n_capitals``, ``n_digits``.
    - ``n_lines`` that hold a word, and ``n_dup_lines``, those of them that equal an earlier one.
    - ``n_repeat_words``: the words in any occurrence of a three-word window that occurs twice or more.
    """

    def take_apart(text: Column) -> Column:
        return F.struct(
            split_words(text).alias("words"),
            F.filter(F.split(text, "\n"), lambda line: line.rlike(r"\S")).alias(
                "lines"
            ),
            F.array_join(
                F.regexp_extract_all(text, F.lit(_NON_LOWERCASE_PATTERN), 0), ""
            ).alias("unusual"),
        )

    def count(parts: Column) -> Column:
        words = parts["words"]
        lines = parts["lines"]
        unusual = parts["unusual"]
        counts = {
            "n_words": F.size(words),
            "n_distinct_words": F.size(F.array_distinct(words)),
            "word_chars": F.length(F.array_join(words, "")),
            **{
                name: F.length(F.regexp_replace(unusual, f"[^{own}]+", ""))
                for name, own in _CHARACTER_CLASSES.items()
            },
            "n_lines": F.size(lines),
            "n_dup_lines": F.size(lines) - F.size(F.array_distinct(lines)),
            "n_repeat_words": _words_in_repeated_windows(words),
        }
        return F.struct(
            *(value.cast("long").alias(name) for name, value in counts.items())
        )

    return let(let(text, take_apart), count)


def ratio(counts: Column, name: str) -> Column:
    """One of the :data:`RATIOS` of a :func:`text_counts` struct. It is 0 for a text without words."""
    numerator, denominator = RATIOS[name]
    return counts[numerator] / F.greatest(counts[denominator], F.lit(1))


def all_ratios(counts: Column) -> Column:
    """The :data:`RATIOS` of a :func:`text_counts` struct as an array, in their order."""
    return F.array(*(ratio(counts, name) for name in RATIOS))


def _words_in_repeated_windows(words: Column) -> Column:
    """Windows are sorted by their hash, which is cheap, and only those that share one are compared as text."""

    def window(start: Column) -> list[Column]:
        return [words[start + offset] for offset in range(_WINDOW_WORDS)]

    def hash_and_start(start: Column) -> Column:
        return F.shiftleft(F.hash(*window(start)).cast("long"), 32).bitwiseOR(start)

    def text_and_start(key: Column) -> Column:
        start = key.bitwiseAND(2**31 - 1).cast("int")
        return F.struct(
            F.concat_ws(" ", *window(start)).alias("text"), start.alias("start")
        )

    keys = F.transform(index_range(F.size(words) - _WINDOW_WORDS + 1), hash_and_start)
    suspects = F.transform(
        _filter_duplicates_by_key(keys, lambda key: F.shiftright(key, 32)),
        text_and_start,
    )
    starts = _filter_duplicates_by_key(suspects, lambda suspect: suspect["text"])[
        "start"
    ]
    covered = F.flatten(
        F.transform(starts, lambda start: F.sequence(start, start + _WINDOW_WORDS - 1))
    )
    return F.size(F.array_distinct(covered))


def _filter_duplicates_by_key(
    elements: Column, key: Callable[[Column], Column]
) -> Column:
    """The elements that share their ``key`` with another. Sorting the elements must bring equal keys together."""

    def beside_twin(ordered: Column) -> Column:
        def matches(own: Column, other: Column) -> Column:
            return key(own) == key(F.get(ordered, other))

        return F.filter(
            ordered, lambda own, at: matches(own, at - 1) | matches(own, at + 1)
        )

    return let(F.sort_array(elements), beside_twin)
