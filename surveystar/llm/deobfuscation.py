"""Deobfuscate leetspeak, spaced-out words and repeated letters using noisy-channel decoding.

The input is converted to a lattice with one column of candidates per run of identical characters.
The Viterbi algorithm finds the path that minimises the cost under a character n-gram model of the
corpus plus the penalties for the edits it assumes. All costs are negative log probabilities.
"""

from __future__ import annotations

import math
import re
import string
import unicodedata
from array import array
from bisect import bisect_left
from collections.abc import Callable, Iterable
from dataclasses import dataclass
from functools import cached_property, lru_cache
from itertools import groupby
from operator import itemgetter

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from surveystar.llm.batches import PieceCache, bytes_isin, make_text_udf
from surveystar.llm.corpus import sanitise_text

# Maps digits, symbols and Cyrillic letters to the Latin letters they may represent.
HOMOGLYPHS = {
    **{
        "0": "o",
        "1": "il",
        "2": "z",
        "3": "e",
        "4": "a",
        "5": "s",
        "6": "bg",
        "7": "t",
        "8": "b",
        "9": "g",
    },
    **{
        "@": "a",
        "$": "s",
        "€": "e",
        "!": "i",
        "|": "il",
        "+": "t",
        "(": "c",
        "*": "aeiou",
    },
    **{"а": "a", "е": "e", "і": "i", "о": "o", "р": "p", "с": "c", "у": "y", "х": "x"},
}

# Penalties for a homoglyph substitution, a padding character, an elongated run of three or more characters,
# a letter typed twice, and a digit or symbol next to letters that represents no letter.
_SUBSTITUTED = 2.0
_PADDING = 2.0
_STRETCHED = 1.0
_DOUBLED = 8.0
_STRAY = 5.0
# Penalty for assuming that a single space splits a word in two.
_SPLIT_COST = 8.0
_LEET_CHARS = "0123456789@$€"
# Prune paths whose cost exceeds the best path's by more than this margin.
_BEAM_THRESHOLD = 20.0

# The model predicts each character from the previous four. Words start with "^" and end with a space.
_NGRAM_ORDER = 5
_START, _END = "^", " "
_PRIOR_COUNT, _UNSEEN_CHANCE = 10, 1 / 100
_SPARK_HASH_SEED = 42

# Matches from a word's first repeated letter until its last repeat is outside the model's context window.
_REPEATS = re.compile(rf"(.)\1+(?:.*(.)\2)?.{{0,{_NGRAM_ORDER - 1}}}")
_SEPARATOR_CHARS = string.whitespace + "".join(
    mark for mark in string.punctuation if mark not in HOMOGLYPHS
)
_UTF8_WIDTH = np.searchsorted([0xC0, 0xE0, 0xF0], np.arange(256), "right") + 1

Candidates = tuple[tuple[str, float], ...]


@dataclass(frozen=True)
class CharacterModel:
    """Within-word character n-gram model, stored as sorted 64-bit hash ``keys`` and their ``counts``."""

    keys: array
    counts: array

    @classmethod
    def fit(cls, docs: DataFrame) -> CharacterModel:
        """Count n-grams in all texts, skipping possibly obfuscated words (with digits, symbols or tripled letters)."""
        word = F.col("word")
        padded_word = F.col("spelled")
        words_df = docs.select(
            F.explode(F.split(sanitise_text(), rf"[^a-z\p{{L}}{_LEET_CHARS}]")).alias(
                "word"
            )
        )
        # Filter on the aggregate rather than the grouping key, so Spark doesn't test every occurrence of a word.
        clean_count = F.when(
            word.rlike(r"\A\p{L}++\z") & ~word.rlike(r"(.)\1\1"), F.count("*")
        ).alias("uses")
        word_counts_df = words_df.groupBy(word).agg(clean_count).dropna()

        # An unbroken run of letters can span a whole text, so split it into chunks that count as separate words.
        chunks = F.explode(
            F.regexp_extract_all(F.lower(word), F.lit(".{1,64}"), 0)
        ).alias("part")
        positions_df = (
            word_counts_df.select("uses", chunks)
            .select(
                "uses", F.concat(F.lit(_START), "part", F.lit(_END)).alias("spelled")
            )
            .withColumn("end", F.explode(F.sequence(F.lit(1), F.length(padded_word))))
        )
        ngrams_df = positions_df.groupBy(
            F.right(F.left(padded_word, "end"), F.lit(_NGRAM_ORDER)).alias("gram")
        ).sum("uses")
        suffixes = F.array_distinct(
            F.array(
                *(F.right("gram", F.lit(length)) for length in range(_NGRAM_ORDER + 1))
            )
        )
        table = (
            ngrams_df.select(
                F.explode(suffixes).alias("gram"), F.col("sum(uses)").alias("uses")
            )
            .groupBy(F.xxhash64("gram").alias("key"))
            .agg(F.sum("uses").cast("float").alias("uses"))
            .toArrow()
            .sort_by("key")
        )
        return cls(
            array("q", table["key"].to_numpy().tobytes()),
            array("f", table["uses"].to_numpy().tobytes()),
        )

    def advance(self, context: str, candidate: str) -> tuple[float, str]:
        """Return the cost of ``candidate`` given ``context``, and the next context. Ending an empty word costs 0."""
        cost = 0.0
        for character in candidate:
            if (context, character) != (_START, _END):
                cost -= math.log(self._chance(context, character))
            context = (
                _START
                if character == _END
                else (context + character)[1 - _NGRAM_ORDER :]
            )
        return cost, context

    def _chance(self, context: str, character: str) -> float:
        """Return P(character | context), smoothed using the lower-order estimate as a prior."""
        prior = (
            self._shorter_chance(context[1:], character) if context else _UNSEEN_CHANCE
        )
        context_count = self._count(context)
        ngram_count = (
            min(self._count(context + character), context_count)
            if context_count
            else 0.0
        )
        return (ngram_count + _PRIOR_COUNT * prior) / (context_count + _PRIOR_COUNT)

    @cached_property
    def _shorter_chance(self) -> Callable[[str, str], float]:
        return lru_cache(maxsize=2**16)(self._chance)

    def _count(self, ngram: str) -> float:
        key = (xxh64_intdigest(ngram.encode(), _SPARK_HASH_SEED) ^ 2**63) - 2**63
        index = bisect_left(self.keys, key)
        return (
            self.counts[index]
            if index < len(self.keys) and self.keys[index] == key
            else 0.0
        )

    def __reduce__(self) -> tuple[type, tuple[array, array]]:
        """Exclude the cache when pickling the model."""
        return type(self), (self.keys, self.counts)


class Deobfuscator:
    """Decodes texts into their most likely lowercase words, with one space before and after each word."""

    def __init__(self, model: CharacterModel) -> None:
        self._model = model

    def __call__(self, texts: pa.Array) -> pa.Array:
        """Deobfuscate an array of non-null texts. Each distinct word is decoded once per worker."""
        empty, space = pa.array([b"", b" "], pa.large_binary())
        padded = pc.binary_join_element_wise(
            empty, texts.cast(pa.large_binary()), empty, space
        )
        return pc.binary_join_element_wise(
            self._memo.apply(padded, _word_starts), empty, space
        ).cast(pa.string())

    def rejoined(self, text: str) -> str:
        """Remove spaces from deobfuscated text that are more likely to split one word than to separate two."""
        space_candidates = ((_END, 0.0), ("", _SPLIT_COST))
        lattice = (
            space_candidates if character == _END else ((character, 0.0),)
            for character in text
        )
        return f" {self._viterbi([*lattice, ((_END, 0.0),)])}"

    @cached_property
    def _memo(self) -> PieceCache:
        return PieceCache(
            lambda pieces: pa.array(
                [self._restore(piece) for piece in pieces], pa.binary()
            )
        )

    @cached_property
    def _advance(self) -> Callable[[str, str], tuple[float, str]]:
        return lru_cache(maxsize=2**16)(self._model.advance)

    def _restore(self, piece: str) -> str:
        token = unicodedata.normalize("NFKC", piece).lower().strip(_SEPARATOR_CHARS)
        if token.isalpha() and HOMOGLYPHS.keys().isdisjoint(token):
            return f" {self._unstretched(token)}"
        if not any(map(str.isalpha, token)):
            return ""
        return "".join(
            f" {word}"
            for word in self._viterbi([*_build_lattice(token), ((_END, 0.0),)]).split()
        )

    def _unstretched(self, word: str) -> str:
        """Correct repeated letters in an alphabetic word. Paths differ only near repeats, so decode just that span."""
        if not (repeats := _REPEATS.search(word)):
            return word
        prefix = word[: repeats.start()]
        suffix = word[repeats.end() :]
        lattice = (
            _build_lattice(repeats[0])
            if suffix
            else [*_build_lattice(repeats[0]), ((_END, 0.0),)]
        )
        return (
            prefix
            + self._viterbi(lattice, (_START + prefix)[1 - _NGRAM_ORDER :]).rstrip(_END)
            + suffix
        )

    def _viterbi(
        self, lattice: Iterable[Candidates], initial_context: str = _START
    ) -> str:
        """Return the lowest-cost decoding. Future costs depend only on the context, so keep one path per context."""
        advance = self._advance
        paths = {initial_context: (0.0, None)}
        best_cost = 0.0
        for candidates in lattice:
            next_paths = {}
            cost_limit = best_cost + _BEAM_THRESHOLD
            best_cost = math.inf
            for context, (cost, backpointer) in paths.items():
                if cost > cost_limit:
                    continue
                for candidate, penalty in candidates:
                    step_cost, next_context = advance(context, candidate)
                    total_cost = cost + penalty + step_cost
                    if (
                        next_context not in next_paths
                        or total_cost < next_paths[next_context][0]
                    ):
                        next_paths[next_context] = total_cost, (backpointer, candidate)
                        best_cost = total_cost if total_cost < best_cost else best_cost
            paths = next_paths
        _, backpointer = min(paths.values(), key=itemgetter(0))
        reversed_path = []
        while backpointer:
            backpointer, candidate = backpointer
            reversed_path.append(candidate)
        return "".join(reversed(reversed_path))


def deobfuscate_texts(docs: DataFrame, model: CharacterModel) -> DataFrame:
    """Return ``doc_id`` and the deobfuscated ``restored`` text for every row. Texts without letters become empty."""
    deobfuscate_udf = make_text_udf(docs.sparkSession, Deobfuscator(model), "string")
    return docs.select(
        "doc_id", F.trim(deobfuscate_udf(sanitise_text())).alias("restored")
    )


def _build_lattice(token: str) -> list[Candidates]:
    return [
        _run_candidates(character, min(len(list(run)), 3))
        for character, run in groupby(token)
    ]


@lru_cache(maxsize=2**12)
def _run_candidates(character: str, times: int) -> Candidates:
    """Return the candidate decodings and their penalties for a run of identical characters."""
    letters = [(letter, _SUBSTITUTED) for letter in HOMOGLYPHS.get(character, "")]
    if character.isalpha():
        letters, gaps = [(character, 0.0), *letters], []
    else:
        noise_cost = _STRAY if character in _LEET_CHARS else 0.0
        gaps = [(_END, noise_cost), ("", noise_cost + _PADDING)]
    length_costs = {
        1: {1: 0.0},
        2: {2: 0.0, 1: _DOUBLED},
        3: {1: _STRETCHED, 2: _STRETCHED},
    }[times]
    return (
        *(
            (letter * n, cost + length_cost)
            for letter, cost in letters
            for n, length_cost in length_costs.items()
        ),
        *gaps,
    )


def _word_starts(data: np.ndarray) -> np.ndarray:
    """Mark boundaries at whitespace and trailing punctuation, except within three or more spaced-out characters."""
    is_boundary = data <= ord(" ")
    is_whitespace = is_boundary.copy()
    is_boundary[:-1] |= bytes_isin(data[:-1], b".,;:?!") & is_whitespace[1:]
    is_boundary[1:] &= is_whitespace[1:] | ~is_whitespace[:-1]

    boundaries = np.flatnonzero(is_boundary)
    is_single_char = is_whitespace[boundaries[:-1]] & (
        np.diff(boundaries) == 1 + _UTF8_WIDTH[data[boundaries[:-1] + 1]]
    )
    run_starts = np.flatnonzero(
        is_single_char[:-2] & is_single_char[1:-1] & is_single_char[2:]
    )
    is_boundary[boundaries[run_starts + 1]] = is_boundary[
        boundaries[run_starts + 2]
    ] = False
    return is_boundary
