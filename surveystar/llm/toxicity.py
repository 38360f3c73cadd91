"""Toxicity scoring of deobfuscated text.

The scorer is a noisy-OR model over learned cues (whole words and word prefixes): each cue in a text
has an independent probability of making it toxic. A cue therefore has the same weight regardless
of text length, and the model is a human-readable lexicon.

Any space could be splitting a word, but only a space inside a cue can prevent a match. The cue
search also locates those spaces, and only the two words around each are decoded as one lattice.
"""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass
from functools import cached_property

import ahocorasick
import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from surveystar.llm.batches import make_text_udf
from surveystar.llm.corpus import MAX_EXAMPLES, labelled_sample, sanitise_text
from surveystar.llm.deobfuscation import CharacterModel, Deobfuscator
from surveystar.llm.expressions import split_words
from surveystar.operators.lineage import materialize, materialize_with_metrics, release

THRESHOLD = 0.7

_STEM_LENGTHS = (4, 5, 7)
# Characters matched on each side of a space inside a cue. Less context would only add candidates to decode.
_SPLIT_CONTEXT = 8
# Pseudo-count of clean examples added to every cue, which shrinks uninformative cues to zero.
_PENALTY = 0.5
_NEGLIGIBLE_HAZARD = 0.01
_UPDATES, _STEP = 400, 0.2


@dataclass(frozen=True)
class ToxicityModel:
    """Models toxicity probability as ``1 - exp(-h)``, where h is ``background`` plus the matched cues' ``hazards``.

    Every cue has a leading space. Whole-word cues also have a trailing space.
    """

    characters: CharacterModel
    hazards: Mapping[str, float]
    background: float

    @classmethod
    def fit(
        cls, docs: DataFrame, labels: DataFrame, max_examples: int = MAX_EXAMPLES
    ) -> ToxicityModel:
        """Fit the character model on all ``docs``, then fit ``labels.toxic`` on at most ``max_examples`` of them.

        Every word and stem in the examples is counted in Spark, and those that recur mostly in toxic
        examples become candidate cues. Without toxic examples there are no cues, and every score is 0.
        """
        char_model = CharacterModel.fit(docs)
        deobfuscated = make_text_udf(
            docs.sparkSession, Deobfuscator(char_model), "string"
        )(F.col("text"))
        sample = labelled_sample(docs, labels, "toxic", max_examples)
        # Deduplicate after deobfuscation, so that copies of a text don't inflate the counts of its rare words.
        examples, class_counts = materialize_with_metrics(
            sample.select("label", deobfuscated.alias("restored")).distinct(),
            toxic=F.count_if("label"),
            clean=F.count_if(~F.col("label")),
        )
        if not class_counts["toxic"]:
            return cls(char_model, {}, 0.0)

        occurrences = examples.select(
            "label", F.xxhash64("restored").alias("example"), "restored"
        ).select("*", _explode_cues())
        candidates = materialize(_select_informative_cues(occurrences))
        groups = _group_equivalent_cues(
            occurrences.where("label").join(candidates, "cue")
        ).toArrow()
        release(examples, candidates)
        return cls(
            char_model,
            *_fit_hazards(groups, class_counts["toxic"], class_counts["clean"]),
        )

    def assess(self, texts: pa.Array) -> pa.Array:
        """Return the ``score`` and matched ``cues`` for non-null texts. Stems are marked with a trailing ``*``."""
        deobfuscated = (
            self._restorer(texts).to_pylist() if self.hazards else [None] * len(texts)
        )
        matches = [self._cues_in(text) if text else [] for text in deobfuscated]
        hazards = np.array(
            [
                self.background + sum(self.hazards[cue] for cue in cues)
                for cues in matches
            ]
        )
        cue_names = [
            [cue.strip() if cue.endswith(" ") else f"{cue.strip()}*" for cue in cues]
            for cues in matches
        ]
        fields = [1 - np.exp(-hazards), pa.array(cue_names, pa.list_(pa.string()))]
        return pa.StructArray.from_arrays(fields, ["score", "cues"])

    def _cues_in(self, text: str) -> list[str]:
        """Return the distinct cues in deobfuscated text, including those in word pairs that decode as one word."""
        matches, pair_spans = set(), set()
        for match_end, pattern in self._automaton.iter(text):
            matches.add(pattern)
            if pattern not in self.hazards:
                split_pos = match_end + 1 - len(pattern) + pattern.index(" ", 1)
                pair_spans.add(
                    (text.rindex(" ", 0, split_pos) + 1, text.index(" ", split_pos + 1))
                )
        for word_pair in {text[start:end] for start, end in pair_spans}:
            matches.update(
                pattern
                for _, pattern in self._automaton.iter(
                    self._restorer.rejoined(word_pair)
                )
            )
        return sorted(pattern for pattern in matches if pattern in self.hazards)

    @cached_property
    def _restorer(self) -> Deobfuscator:
        return Deobfuscator(self.characters)

    @cached_property
    def _automaton(self) -> ahocorasick.Automaton:
        automaton = ahocorasick.Automaton()
        for cue in self.hazards:
            split_positions = range(2, len(cue.rstrip()))
            split_patterns = (
                f"{cue[max(i - _SPLIT_CONTEXT, 0) : i]} {cue[i : i + _SPLIT_CONTEXT]}"
                for i in split_positions
            )
            for pattern in (cue, *split_patterns):
                automaton.add_word(pattern, pattern)
        automaton.make_automaton()
        return automaton


def score_toxicity(
    docs: DataFrame, model: ToxicityModel, threshold: float = THRESHOLD
) -> DataFrame:
    """``doc_id, score, predicted, cues`` for every row, repeated rows and null ids included, without a shuffle.

    ``predicted`` is 1 if the score is ``threshold`` or more. A text without cues, such as an empty
    one, has the model's lowest score.
    """
    score_udf = make_text_udf(
        docs.sparkSession, model.assess, "score double, cues array<string>"
    )
    predicted = (F.col("assessed.score") >= threshold).cast("int").alias("predicted")
    scored = docs.select("doc_id", score_udf(sanitise_text()).alias("assessed"))
    return scored.select("doc_id", "assessed.score", predicted, "assessed.cues")


def _explode_cues() -> Column:
    """Explode the ``restored`` column into one ``cue`` row per distinct word and stem."""

    def build_word_cues(word: Column) -> Column:
        padded = F.concat(F.lit(" "), word, F.lit(" "))
        return F.array(
            padded, *(F.substring(padded, 1, 1 + length) for length in _STEM_LENGTHS)
        )

    words = F.array_distinct(split_words(F.col("restored")))
    return F.explode(
        F.array_distinct(F.flatten(F.transform(words, build_word_cues)))
    ).alias("cue")


def _select_informative_cues(occurrences: DataFrame) -> DataFrame:
    """Return cues with at least two toxic examples and more toxic than clean ones, with their ``clean`` count."""
    toxic_count = F.col("toxic")
    clean_count = F.col("clean")
    counts = occurrences.groupBy("cue").agg(
        F.count_if("label").alias("toxic"), F.count_if(~F.col("label")).alias("clean")
    )
    return counts.where((toxic_count >= 2) & (toxic_count > clean_count)).select(
        "cue", "clean"
    )


def _group_equivalent_cues(toxic_occurrences: DataFrame) -> DataFrame:
    """Group ``cues`` that share the same toxic ``examples`` and the same ``clean`` count.

    Such cues are indistinguishable in training, so their shared hazard is fitted once.
    """
    by_cue = toxic_occurrences.groupBy("cue", "clean").agg(
        F.sort_array(F.collect_list("example")).alias("examples")
    )
    return by_cue.groupBy("examples", "clean").agg(
        F.sort_array(F.collect_list("cue")).alias("cues")
    )


def _fit_hazards(
    groups: pa.Table, toxic_count: int, clean_count: int
) -> tuple[dict[str, float], float]:
    """Fit the cue and background hazards by penalised maximum likelihood, using multiplicative updates.

    At the optimum, a cue's marginal likelihood gain on toxic examples equals its marginal loss on clean ones.
    """
    groups = groups.take(pc.sort_indices(pc.list_element(groups["cues"], 0)))
    cue_counts, example_counts = (
        pc.list_value_length(groups[name]).to_numpy() for name in ("cues", "examples")
    )
    example_ids = (
        pc.dictionary_encode(pc.list_flatten(groups["examples"]).combine_chunks())
        .indices.to_numpy()
        .astype(int)
    )
    offsets = np.cumsum(example_counts) - example_counts
    smoothed_clean_counts = groups["clean"].to_numpy() + _PENALTY

    hazards = np.full(len(smoothed_clean_counts), 0.1)
    background = 0.1
    for _ in range(_UPDATES):
        example_hazards = np.bincount(
            example_ids, np.repeat(hazards * cue_counts, example_counts), toxic_count
        )
        gradients = 1 / np.expm1(np.clip(background + example_hazards, 1e-9, 30))
        hazards *= (
            np.add.reduceat(gradients[example_ids], offsets) / smoothed_clean_counts
        ) ** _STEP
        background *= (gradients.sum() / (clean_count + _PENALTY)) ** _STEP
    fitted = zip(groups["cues"].to_pylist(), hazards.tolist())
    return {
        cue: hazard
        for cues, hazard in fitted
        if hazard > _NEGLIGIBLE_HAZARD
        for cue in cues
    }, float(background)
