"""Language identification with hyperdimensional profiles (Joshi, Halseth and Kanerva, 2016).

Each letter maps to a random vector of +1 and -1 values. A trigram vector is the element-wise product
of its letter vectors, each rotated by its position. A text or language profile is a sum of trigram
vectors, so its size is independent of the alphabet and partial profiles can be summed exactly.
"""

from __future__ import annotations

import sys
from collections import defaultdict
from collections.abc import Iterator
from dataclasses import dataclass
from functools import cache, lru_cache, partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from surveystar.llm.batches import iter_chunks, make_text_udf
from surveystar.llm.corpus import sanitise_text
from surveystar.workers import ship_package

UNDETERMINED = "und"
# Prototypes are collected and broadcast, so cap the cardinality in case lang holds free text.
MAX_LANGUAGES = 2_000

# These limits bound the count matrix shared by a block of texts. Longer texts are counted one passage at a time.
_TEXT_BATCH_SIZE = 96
_PASSAGE_LETTERS = 2**18
_TRIGRAM_BATCH_SIZE = 256
_CODE_BITS = 21


@dataclass(frozen=True)
class LanguageProfiles:
    """Sorted language labels and a unit-length prototype vector for each."""

    languages: tuple[str, ...]
    prototypes: np.ndarray

    @classmethod
    def fit(cls, docs: DataFrame, dimensions: int = 1024) -> LanguageProfiles:
        """Fit a profile for each non-null ``lang``. Each task emits one sum per language, regardless of input size."""
        labelled_df = docs.select(
            F.col("lang").cast("string"), sanitise_text().alias("text")
        ).dropna()
        if labelled_df.select("lang").distinct().count() > MAX_LANGUAGES:
            raise ValueError(f"lang has more than {MAX_LANGUAGES} values")
        ship_package(docs.sparkSession)
        sums = (
            labelled_df.mapInArrow(
                partial(_sum_language_profiles, dimensions),
                "lang string, profile array<bigint>",
            )
            .select("lang", F.posexplode("profile").alias("dimension", "value"))
            .groupBy("lang", "dimension")
            .agg(F.sum("value").cast("double").alias("value"))
            .toArrow()
            .sort_by([("lang", "ascending"), ("dimension", "ascending")])
        )
        profiles = sums["value"].to_numpy().reshape(-1, dimensions)
        return cls(
            tuple(sums["lang"].unique().to_pylist()),
            profiles / np.linalg.norm(profiles, axis=1, keepdims=True),
        )

    def closest(self, texts: pa.Array) -> pa.Array:
        """Predict ``lang_pred`` and ``score`` for an array of non-null texts."""
        dimensions = self.prototypes.shape[1]
        label_indices, scores = [], []
        for block in _iter_text_blocks(texts):
            profiles = _build_profiles(
                block, np.eye(len(block), dtype=np.float32), dimensions
            ).astype(float)
            norms = np.linalg.norm(profiles, axis=1)
            similarities = np.round(
                profiles @ self.prototypes.T / np.maximum(norms, 1)[:, None], 12
            )
            # Column 0 is the UNDETERMINED fallback, selected only for an empty profile or when no languages are known.
            similarities = np.column_stack(
                [np.where(norms > 0, -np.inf, 0), similarities]
            )
            label_indices.append(similarities.argmax(axis=1))
            scores.append(similarities.max(axis=1).clip(0, 1))
        predictions = pa.array([UNDETERMINED, *self.languages]).take(
            np.concatenate(label_indices)
        )
        return pa.StructArray.from_arrays(
            [predictions, np.concatenate(scores)], ["lang_pred", "score"]
        )


def identify_languages(docs: DataFrame, profiles: LanguageProfiles) -> DataFrame:
    """``doc_id, lang_pred, score`` for every row, repeated rows and null ids included, without a shuffle.

    The score is the cosine with the closest prototype, or 0 if that is negative. Of equally close
    languages the first in order wins. A text without a letter, or any text if no language is known,
    is ``und`` with score 0.
    """
    predict_udf = make_text_udf(
        docs.sparkSession, profiles.closest, "lang_pred string, score double"
    )
    return docs.select("doc_id", predict_udf(sanitise_text()).alias("closest")).select(
        "doc_id", "closest.*"
    )


def _sum_language_profiles(
    dimensions: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    sums = defaultdict(int)
    for batch in batches:
        for language in batch["lang"].unique().to_pylist():
            for block in _iter_text_blocks(
                batch["text"].filter(pc.equal(batch["lang"], language))
            ):
                sums[language] += _build_profiles(
                    block, np.ones((1, len(block)), np.float32), dimensions
                )[0]
    for language, profile in sums.items():
        if profile.any():
            yield pa.record_batch({"lang": [language], "profile": [profile]})


def _iter_text_blocks(texts: pa.Array) -> Iterator[list[str]]:
    """Yield blocks of lowercased, space-padded texts. Each block fits in one passage or holds a single text."""
    for chunk in iter_chunks(texts, _PASSAGE_LETTERS - 2 * _TEXT_BATCH_SIZE):
        for start in range(0, len(chunk), _TEXT_BATCH_SIZE):
            yield [
                f" {text.lower()} "
                for text in chunk[start : start + _TEXT_BATCH_SIZE].to_pylist()
            ]


def _build_profiles(
    texts: list[str], membership: np.ndarray, dimensions: int
) -> np.ndarray:
    """Build one profile per row of ``membership``, an indicator matrix that selects the texts to sum.

    Each letter forms a trigram with its two neighbours, with non-letters treated as spaces. Trigrams
    are weighted by the logarithm of their count in the passage, so repetition can't dominate a profile.
    """
    code_points = np.frombuffer("".join(texts).encode("utf-32-le"), np.uint32)
    text_offsets = np.cumsum([0, *map(len, texts)])
    profiles = np.zeros((len(membership), dimensions), np.int64)
    for start in range(0, len(code_points) - 2, _PASSAGE_LETTERS):
        letters = _letter_codes().take(
            code_points[start : start + _PASSAGE_LETTERS + 2]
        )
        first = letters[:-2]
        middle = letters[1:-1]
        last = letters[2:]
        encoded = pc.dictionary_encode(
            (first << 2 * _CODE_BITS | middle << _CODE_BITS | last) * (middle > 0)
        )
        trigrams = encoded.dictionary.to_numpy()

        row_offsets = np.repeat(
            np.arange(len(texts)) * len(trigrams),
            np.diff((text_offsets - start - 1).clip(0, len(middle))),
        )
        counts = np.bincount(
            row_offsets + encoded.indices.to_numpy(),
            minlength=len(texts) * len(trigrams),
        )
        _, weights = np.frexp(counts.reshape(len(texts), -1).astype(np.float32))
        weights = membership @ weights.astype(np.float32) * (trigrams > 0)
        profiles += _weighted_sums(weights, trigrams, dimensions).astype(np.int64)
    return profiles


def _weighted_sums(
    weights: np.ndarray, trigrams: np.ndarray, dimensions: int
) -> np.ndarray:
    """Multiply ``weights`` by the trigram vectors. Per-passage sums are small enough to be exact in float32."""
    positions = np.arange(3)[:, None]
    alphabet, letter_indices = np.unique(
        trigrams >> _CODE_BITS * positions & 2**_CODE_BITS - 1, return_inverse=True
    )
    letter_vectors = np.stack(
        [_letter_vector(code, dimensions) for code in alphabet.tolist()]
    )
    last, middle, first = (np.roll(letter_vectors, shift, axis=1) for shift in range(3))

    sums = np.zeros((len(weights), dimensions), np.float32)
    for start in range(0, len(trigrams), _TRIGRAM_BATCH_SIZE):
        batch = slice(start, start + _TRIGRAM_BATCH_SIZE)
        trigram_vectors = (
            last[letter_indices[0, batch]]
            * middle[letter_indices[1, batch]]
            * first[letter_indices[2, batch]]
        )
        sums += weights[:, batch] @ trigram_vectors.astype(np.float32)
    return sums


@cache
def _letter_codes() -> np.ndarray:
    """Return a lookup table that maps letter code points to themselves and all others to 0."""
    code_points = np.arange(sys.maxunicode + 1, dtype=np.uint32)
    return np.where(np.strings.isalpha(code_points.view("U1")), code_points, 0).astype(
        np.int64
    )


@lru_cache(maxsize=2**14)
def _letter_vector(code: int, dimensions: int) -> np.ndarray:
    """Return a random +1/-1 vector, seeded by code point so that workers agree without a predefined alphabet."""
    bits = np.random.PCG64(code).random_raw(dimensions) & 1
    return 2 * bits.astype(np.int8) - 1
