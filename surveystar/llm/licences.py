"""Detect licence statements by matching templates on the Dice coefficient of word bigrams.

A statement is rarely a whole document, so each sentence, line and paragraph is also compared. Two
filters prune nearly all comparisons without losing matches: the bigram sets must be similar in size,
and the passage must contain an anchor word. Notices embedded in other text are found with a sliding
window of the template's length. Matching uses only native Spark expressions.
"""

from __future__ import annotations

import json
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from surveystar.llm.corpus import sanitise_text
from surveystar.llm.expressions import expand_struct, let, index_range
from surveystar.llm.licence_templates import COMMON_TEMPLATES, EXTENDS, Template

# Templates are broadcast, so cap their size. The limit is several times the size of the full SPDX list.
MAX_TEMPLATE_BYTES = 16 << 20

# Paragraph, line and sentence delimiters.
_PASSAGE_DELIMITERS = (r"\n[^\p{L}\p{N}\n]*+\n", r"\n", r"(?<=[.!?])\s")
# Matches any character except letters, digits and the dot within a version number.
_WORD_BREAK = r"[^a-z\p{L}\p{N}](?<![0-9]\.(?=[0-9]))"
_REPLACEMENTS = {
    "licence": "license",
    "https": "http",
    "&": " and ",
    ".0+": ".0 or later",
    ".1+": ".1 or later",
    # Collapse the SPDX tag to one token so that it can't outweigh the short identifier after it.
    "spdx-license-identifier": "spdx",
}

# Patterns for an SPDX tag, its expression and each licence in it. Terms after WITH are exceptions, not licences.
_TAG = "SPDX-License-Identifier:"
_TAG_EXPRESSION = rf"{_TAG}([ \t\w.+()-]++)"
_TAG_TERM = r"(?:\A|[ \t)](?i:OR|AND)(?=[ \t(]))[ \t(]*+([\w.+-]++)"

_EPSILON = 1e-9


def scan_licences(
    docs: DataFrame,
    templates: Sequence[Template] = COMMON_TEMPLATES,
    min_dice: float = 0.8,
) -> DataFrame:
    """Return ``doc_id, licence, dice, passage, licences`` for every document.

    ``licence``, ``dice`` and ``passage`` describe the best match, and are null if there is none (e.g. for
    empty text). Ties prefer whole-passage matches over embedded ones, then the licence that sorts first.
    ``licences`` is the sorted list of detected licences, excluding any that another detected licence
    extends. Rows with the same ``doc_id``, including null, are treated as one document.
    """
    passage_matches_df = find_statements(docs, templates, min_dice).withColumn(
        "embedded", F.lit(False)
    )
    embedded_matches_df = find_embedded_statements(
        docs, templates, min_dice
    ).withColumn("embedded", F.lit(True))
    best_match = F.min(
        F.struct(
            (-F.col("dice")).alias("rank"), "embedded", "licence", "dice", "passage"
        )
    ).alias("match")
    best_per_licence_df = (
        passage_matches_df.unionByName(embedded_matches_df)
        .groupBy("doc_id", "licence")
        .agg(best_match)
    )
    matches_df = best_per_licence_df.groupBy("doc_id").agg(
        F.collect_list("match").alias("matches")
    )
    matches_df = matches_df.select(
        F.col("doc_id").alias("found_id"),
        _drop_subsumed_matches(F.col("matches")).alias("matches"),
    )
    return (
        docs.select("doc_id")
        .distinct()
        .join(
            matches_df.hint("merge"),
            F.col("doc_id").eqNullSafe(F.col("found_id")),
            "left",
        )
        .withColumn("best", F.array_min("matches"))
        .withColumn("licences", F.coalesce(F.sort_array("matches.licence"), F.array()))
        .select("doc_id", "best.licence", "best.dice", "best.passage", "licences")
    )


def find_statements(
    docs: DataFrame,
    templates: Sequence[Template] = COMMON_TEMPLATES,
    min_dice: float = 0.8,
) -> DataFrame:
    """Return the best match (``doc_id, passage, licence, dice``) per distinct passage scoring at least ``min_dice``.

    Matching ignores case, punctuation, comment markers, line wrapping and British spelling. A compound
    SPDX tag, such as ``MIT OR Apache-2.0``, is treated as one tag per licence.
    """
    min_overlap_ratio = _min_overlap_ratio(min_dice)
    templates_df = _template_bigrams(docs.sparkSession, templates)
    anchors = _anchor_words(
        [row["template_bigrams"] for row in templates_df.collect()], min_overlap_ratio
    )

    def contains_anchor(words: Column) -> Column:
        return F.exists(words, lambda word: word.isin(anchors))

    bigrams = let(
        _tokenize(F.col("passage")),
        lambda words: F.when(contains_anchor(words), _distinct_bigrams(words)),
    )
    passages_df = (
        docs.select("doc_id", sanitise_text().alias("text"))
        .where(contains_anchor(_tokenize(F.col("text"))))
        .select("doc_id", F.explode(_split_passages(F.col("text"))).alias("passage"))
        .select("*", expand_struct(F.struct(bigrams.alias("bigrams"))))
    )

    passage_size = F.size("bigrams")
    template_size = F.size("template_bigrams")
    min_size = template_size * min_overlap_ratio
    max_size = template_size / min_overlap_ratio
    size_index_df = templates_df.withColumn(
        "size_class",
        F.explode(F.sequence(_size_bucket(min_size), _size_bucket(max_size))),
    )
    candidates_df = passages_df.join(
        F.broadcast(size_index_df),
        (_size_bucket(passage_size) == F.col("size_class"))
        & passage_size.between(min_size, max_size),
    )

    dice = (
        2
        * F.size(F.array_intersect("bigrams", "template_bigrams"))
        / (passage_size + template_size)
    )
    return (
        candidates_df.where(dice >= min_dice)
        .groupBy("doc_id", "passage")
        .agg(F.min(F.struct((-dice).alias("rank"), "licence")).alias("best"))
        .select(
            "doc_id", "passage", "best.licence", (-F.col("best.rank")).alias("dice")
        )
    )


def find_embedded_statements(
    docs: DataFrame,
    templates: Sequence[Template] = COMMON_TEMPLATES,
    min_dice: float = 0.8,
) -> DataFrame:
    """Return ``doc_id, passage, licence, dice`` for template-length word windows scoring at least ``min_dice``.

    ``passage`` holds the normalised words, lowercased and without punctuation. Related licences have
    similar wording, so a match is dropped if a better one overlaps more than half of it.
    """
    min_overlap_ratio = _min_overlap_ratio(min_dice)
    templates_df = _template_bigrams(docs.sparkSession, templates)
    template_rows = templates_df.collect()
    anchors = _anchor_words(
        [row["template_bigrams"] for row in template_rows], min_overlap_ratio
    )
    max_length = max((row["length"] for row in template_rows), default=1)

    def filter_anchor_bigrams(bigrams_col: str) -> Column:
        return F.filter(
            bigrams_col,
            lambda bigram: F.exists(
                F.split(bigram, " "), lambda word: word.isin(anchors)
            ),
        )

    blocks_df = (
        docs.select("doc_id", sanitise_text().alias("text"))
        .withColumn("text_id", F.xxhash64("text"))
        .select(
            "doc_id",
            "text_id",
            F.inline(
                let(
                    _tokenize(F.col("text")),
                    lambda words: _anchored_blocks(words, max_length, anchors),
                )
            ),
        )
        .select(
            "*", expand_struct(F.struct(_word_bigrams(F.col("words")).alias("pairs")))
        )
        .withColumn("key", F.explode(F.array_distinct(filter_anchor_bigrams("pairs"))))
    )
    bigram_index_df = templates_df.withColumn(
        "keys", filter_anchor_bigrams("template_bigrams")
    ).withColumn("key", F.explode("keys"))
    matches_df = (
        blocks_df.join(F.broadcast(bigram_index_df), "key")
        # The join emits each block-template pair once per shared key. Deduplicate by keeping the first key.
        .where(F.col("key") == F.get(F.array_intersect("keys", "pairs"), 0))
        .select(
            "doc_id",
            "text_id",
            "licence",
            F.inline(_windows(max_length, min_overlap_ratio)),
        )
        .where(F.col("dice") >= min_dice)
        .groupBy("doc_id", "text_id", "start", "end")
        .agg(
            F.min(
                F.struct((-F.col("dice")).alias("rank"), "licence", "dice", "passage")
            ).alias("best")
        )
    )

    start, end = F.col("start"), F.col("end")
    sort_key = F.struct(
        "best.rank", (start - end).alias("brevity"), "best.licence", start, end
    )
    neighbour_window = (
        Window.partitionBy("doc_id", "text_id")
        .orderBy("start")
        .rangeBetween(-max_length, max_length)
    )

    def is_suppressed_by(other: Column) -> Column:
        overlap = F.least(other["end"], end) - F.greatest(other["start"], start)
        return (other < sort_key) & (2 * overlap > end - start)

    return (
        matches_df.withColumn("rivals", F.collect_list(sort_key).over(neighbour_window))
        .where(~F.exists("rivals", is_suppressed_by))
        .select("doc_id", "best.passage", "best.licence", "best.dice")
    )


def _min_overlap_ratio(min_dice: float) -> float:
    """Return the minimum fraction of a set that another set must contain to reach ``min_dice``."""
    if not 0 < min_dice <= 1:
        raise ValueError("min_dice must be above 0 and at most 1")
    return min_dice / (2 - min_dice) - _EPSILON


def _anchored_blocks(words: Column, stride: int, anchors: list[str]) -> Column:
    """Return the ``offset, words`` blocks containing an anchor. Blocks start ``stride`` apart and overlap by half."""
    offsets = F.transform(
        index_range(F.ceil(F.size(words) / stride).cast("int")), lambda i: i * stride
    )
    blocks = F.transform(
        offsets,
        lambda offset: F.struct(
            offset.alias("offset"),
            F.slice(words, offset + 1, 2 * stride).alias("words"),
        ),
    )
    return F.filter(
        blocks, lambda block: F.exists(block["words"], lambda word: word.isin(anchors))
    )


def _windows(stride: int, min_overlap_ratio: float) -> Column:
    """Score template-length windows that start in a block's first ``stride`` words and may reach ``min_overlap_ratio``.

    Each result holds ``dice``, ``passage``, and the ``start`` and ``end`` word offsets of the overlap in the text.
    """
    template_bigrams = F.col("template_bigrams")
    length = F.col("length")
    offset = F.col("offset")
    min_hits = F.greatest(
        F.ceil(F.size(template_bigrams) * min_overlap_ratio).cast("int"), F.lit(1)
    )

    def score_windows(hits: Column) -> Column:
        def score_window(start: Column) -> Column:
            bigrams = F.array_distinct(F.slice("pairs", start + 1, length - 1))
            window_hits = F.filter(
                hits, lambda hit: hit.between(start, start + length - 2)
            )
            return F.struct(
                (
                    2
                    * F.size(F.array_intersect(bigrams, template_bigrams))
                    / (F.size(bigrams) + F.size(template_bigrams))
                ).alias("dice"),
                F.array_join(F.slice("words", start + 1, length), " ").alias("passage"),
                (offset + F.array_min(window_hits)).alias("start"),
                (offset + F.array_max(window_hits) + 2).alias("end"),
            )

        min_start = F.greatest(F.get(hits, min_hits - 1) + 2 - length, F.lit(0))
        max_start = F.least(
            F.get(hits, F.size(hits) - min_hits),
            F.size("words") - length,
            F.lit(stride - 1),
        )
        return F.when(
            (F.size(hits) >= min_hits) & (min_start <= max_start),
            F.transform(F.sequence(min_start, max_start), score_window),
        )

    hit_positions = F.transform(
        "pairs", lambda bigram, i: F.when(F.array_contains(template_bigrams, bigram), i)
    )
    return F.when(
        F.size(F.array_intersect("pairs", template_bigrams)) >= min_hits,
        let(F.array_compact(hit_positions), score_windows),
    )


def _drop_subsumed_matches(matches: Column) -> Column:
    """Drop matches for licences whose text is contained in another licence matched in the same document."""
    base_licences = (
        F.when(F.array_contains(matches["licence"], licence), base)
        for licence, base in EXTENDS.items()
    )
    subsumed = F.array_compact(F.array(*base_licences))
    return F.filter(
        matches, lambda match: ~F.array_contains(subsumed, match["licence"])
    )


def _template_bigrams(spark: SparkSession, templates: Sequence[Template]) -> DataFrame:
    """Return ``licence``, ``template_bigrams`` and ``length`` (in words) for templates with at least two words."""
    templates_json = json.dumps(
        [{"licence": licence, "text": text} for licence, text in templates]
    )
    if len(templates_json) > MAX_TEMPLATE_BYTES:
        raise ValueError(f"the templates exceed {MAX_TEMPLATE_BYTES} bytes")
    templates_df = spark.range(1, numPartitions=1).select(
        F.inline(
            F.from_json(
                F.lit(templates_json), "array<struct<licence: string, text: string>>"
            )
        )
    )
    words = _tokenize(sanitise_text())
    bigrams_df = templates_df.select(
        "licence",
        let(words, _distinct_bigrams).alias("template_bigrams"),
        F.size(words).alias("length"),
    )
    return bigrams_df.where(F.size("template_bigrams") > 0)


def _anchor_words(
    template_bigrams: list[list[str]], min_overlap_ratio: float
) -> list[str]:
    """Select anchor words such that a passage needs at least one to reach ``min_overlap_ratio`` with any template.

    Long words and version numbers are preferred because they tend to be rare.
    """

    def estimate_rarity(word: str) -> int:
        return len(word) * (2 if "." in word else 1)

    anchors: set[str] = set()
    for bigrams in template_bigrams:
        pairs = [bigram.split(" ") for bigram in bigrams]
        while len(pairs := [pair for pair in pairs if anchors.isdisjoint(pair)]) >= max(
            min_overlap_ratio * len(bigrams), 1
        ):
            anchors.add(
                max((word for pair in pairs for word in pair), key=estimate_rarity)
            )
    return sorted(anchors)


def _split_passages(text: Column) -> Column:
    return F.array_distinct(
        F.concat(
            F.array(text),
            *(F.split(text, delimiter) for delimiter in _PASSAGE_DELIMITERS),
            _split_spdx_tags(text),
        )
    )


def _split_spdx_tags(text: Column) -> Column:
    """Extract the SPDX tags from a text and split them into one tag per licence."""
    expressions = F.regexp_extract_all(text, F.lit(_TAG_EXPRESSION))
    terms = F.flatten(
        F.transform(
            expressions,
            lambda expression: F.regexp_extract_all(expression, F.lit(_TAG_TERM)),
        )
    )
    return F.transform(terms, lambda term: F.concat_ws(" ", F.lit(_TAG), term))


def _tokenize(text: Column) -> Column:
    text = F.lower(text)
    for variant, canonical in _REPLACEMENTS.items():
        text = F.replace(text, F.lit(variant), F.lit(canonical))
    return F.array_remove(F.split(text, _WORD_BREAK), "")


def _word_bigrams(words: Column) -> Column:
    return F.transform(
        index_range(F.size(words) - 1),
        lambda i: F.concat_ws(" ", words[i], words[i + 1]),
    )


def _distinct_bigrams(words: Column) -> Column:
    return F.array_distinct(_word_bigrams(words))


def _size_bucket(size: Column) -> Column:
    """Map a size to a logarithmic bucket about 20% wide, which turns the range join on size into an equi-join."""
    return F.floor(4 * F.log2(size))
