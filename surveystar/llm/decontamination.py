"""Benchmark contamination detection using a word-level Wu-Manber search."""

from __future__ import annotations

import math
from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from surveystar.llm.batches import pack_binary, make_text_udf, unpack_binary
from surveystar.llm.corpus import sanitise_text
from surveystar.llm.expressions import merge_spans
from surveystar.llm.wu_manber import PatternSet
from surveystar.operators.lineage import materialize
from surveystar.operators.lookup import lookup_join

WINDOW_WORDS = 13
# A document is contaminated if at least one in this many of its words is part of a benchmark match.
WORDS_PER_HIT = 20
# The index for a shard of this size uses about 100 MB per worker.
SHARD_BYTES = 16 << 20

# Lowercases ASCII letters and replaces non-alphanumeric ASCII characters with spaces.
_NORMALISATION_TABLE = bytes(
    byte if byte > 127 or chr(byte).isalnum() else ord(" ") for byte in range(256)
).lower()
_OVERLAP_SCHEMA = "n_words bigint, spans array<struct<start: bigint, end: bigint>>, item_ids array<string>"


def find_contamination(
    docs_df: DataFrame,
    benchmark_df: DataFrame,
    window_words: int = WINDOW_WORDS,
    shard_bytes: int = SHARD_BYTES,
) -> DataFrame:
    """``doc_id, n_words, n_hit, spans, item_ids, contaminated`` for every row, repeated rows and null ids included.

    A window is ``window_words`` consecutive words of an item ``(item_id, text)``, or a whole shorter
    item. Words within any occurrence of a window are hit. ``spans`` are their stretches, counted
    in words from 0, and ``item_ids`` the distinct ids of those items, as sorted strings. An item
    without an id hits all the same. A null text has no words, and a text without a hit is clean.

    The benchmark is broadcast in shards of at most ``shard_bytes``, unless one item is longer. Each
    shard takes a scan of the documents, and with a single one nothing is shuffled.
    """
    overlap_df = _with_overlap(
        docs_df.select("doc_id", "text"), benchmark_df, window_words, shard_bytes
    )
    return overlap_df.select(
        "row.doc_id", "n_words", "n_hit", "spans", "item_ids", "contaminated"
    )


def drop_contaminated(
    docs_df: DataFrame,
    benchmark_df: DataFrame,
    window_words: int = WINDOW_WORDS,
    shard_bytes: int = SHARD_BYTES,
) -> DataFrame:
    """Drop rows that :func:`find_contamination` flags as ``contaminated``, leaving the rest unchanged."""
    return (
        _with_overlap(docs_df, benchmark_df, window_words, shard_bytes)
        .where(~F.col("contaminated"))
        .select("row.*")
    )


class BenchmarkIndex:
    """An n-gram index of benchmark items.

    Each window length has its own shift table, so short items don't slow the search for longer ones.
    """

    def __init__(self, item_ids: pa.Array, texts: pa.Array, window_words: int) -> None:
        words, item_indices = _tokenize(texts)
        encoded = pc.dictionary_encode(words)
        self._item_ids = item_ids
        self._vocabulary = encoded.dictionary

        word_counts = np.bincount(item_indices, minlength=len(texts))
        window_lengths = np.minimum(word_counts, window_words)[item_indices]
        is_window_end = (
            np.arange(len(item_indices))
            - (np.cumsum(word_counts) - word_counts)[item_indices]
            >= window_lengths - 1
        )
        token_ids = encoded.indices.to_numpy() + 1
        self._windows = []
        for length in np.unique(window_lengths).tolist():
            ends = np.flatnonzero(is_window_end & (window_lengths == length))
            self._windows.append(
                (
                    PatternSet(token_ids, ends, length),
                    item_indices[ends].astype(np.int32),
                )
            )

    def __call__(self, texts: pa.Array) -> pa.Array:
        """Return ``n_words``, ``spans`` and ``item_ids`` for each text. Texts must be non-null."""
        words, text_indices = _tokenize(texts)
        token_ids = pc.index_in(words, self._vocabulary).fill_null(-1).to_numpy() + 1
        is_hit = np.zeros(len(words), bool)
        matches = [np.empty((2, 0), np.int64)]
        for patterns, item_indices in self._windows:
            ends, pattern_ids = patterns.find(token_ids)
            within_text = text_indices[ends] == text_indices[ends - patterns.length + 1]
            ends = ends[within_text]
            pattern_ids = pattern_ids[within_text]
            for offset in range(patterns.length):
                is_hit[ends - offset] = True
            rows, pattern_ids = np.unique([text_indices[ends], pattern_ids], axis=1)
            match_indices, window_indices = patterns.members(pattern_ids)
            matches.append(
                np.stack([rows[match_indices], item_indices[window_indices]])
            )

        hits = np.flatnonzero(is_hit)
        # Adding the text index creates a gap between texts, so spans never cross a text boundary.
        is_gap = np.diff(hits + text_indices[hits], prepend=-2, append=-2) != 1
        starts = hits[is_gap[:-1]]
        inclusive_ends = hits[is_gap[1:]]
        text_offsets = np.searchsorted(text_indices, np.arange(len(texts) + 1))
        base_offsets = text_offsets[text_indices[starts]]
        spans = pa.StructArray.from_arrays(
            [starts - base_offsets, inclusive_ends + 1 - base_offsets], ["start", "end"]
        )

        rows, item_indices = np.unique(np.hstack(matches), axis=1)
        columns = _group_by_text(
            spans, text_indices[starts], len(texts)
        ), _group_by_text(self._item_ids.take(item_indices), rows, len(texts))
        return pa.StructArray.from_arrays(
            [np.diff(text_offsets), *columns], ["n_words", "spans", "item_ids"]
        )


def _with_overlap(
    docs_df: DataFrame, benchmark_df: DataFrame, window_words: int, shard_bytes: int
) -> DataFrame:
    """Wrap each document in a ``row`` struct and add the benchmark overlap columns."""
    if window_words < 1:
        raise ValueError("a window must hold at least one word")

    def match_shard(rows_df: DataFrame, shard_df: DataFrame) -> DataFrame:
        item_ids, texts = (
            column.combine_chunks() for column in shard_df.toArrow().columns
        )
        overlap_udf = make_text_udf(
            docs_df.sparkSession,
            BenchmarkIndex(item_ids, texts, window_words),
            _OVERLAP_SCHEMA,
        )
        return rows_df.withColumn(
            "overlap", overlap_udf(sanitise_text("row.text"))
        ).select(*rows_df.columns, "overlap.*")

    rows_df = docs_df.select(F.struct("*").alias("row"))
    first_shard_df, *extra_shards = _shards(benchmark_df, shard_bytes)
    overlap_df = match_shard(rows_df, first_shard_df)
    if extra_shards:
        join_keys = {"doc_id": F.col("row.doc_id"), "content": F.xxhash64("row.text")}
        hit_dfs = (
            match_shard(rows_df.withColumns(join_keys), shard_df)
            .where(F.size("spans") > 0)
            .drop("row")
            for shard_df in extra_shards
        )
        agg_exprs = (
            F.flatten(F.collect_set(name)).alias(f"more_{name}")
            for name in ("spans", "item_ids")
        )
        extra_hits_df = (
            reduce(DataFrame.union, map(materialize, hit_dfs))
            .groupBy(*join_keys)
            .agg(*agg_exprs)
        )
        overlap_df = lookup_join(
            overlap_df.withColumns(join_keys),
            extra_hits_df,
            [*join_keys],
            nulls_match=True,
            keys_from=rows_df.withColumns(join_keys),
        )
        overlap_df = overlap_df.withColumns(
            {
                "spans": merge_spans(_concat_matches("spans")),
                "item_ids": _concat_matches("item_ids"),
            }
        )

    n_hit = F.aggregate(
        "spans",
        F.lit(0).cast("long"),
        lambda acc, span: acc + span["end"] - span["start"],
    )
    return overlap_df.withColumns(
        {
            "item_ids": F.sort_array(F.array_distinct(F.array_compact("item_ids"))),
            "n_hit": n_hit,
            "contaminated": (n_hit > 0) & (WORDS_PER_HIT * n_hit >= F.col("n_words")),
        }
    )


def _concat_matches(name: str) -> Column:
    return F.concat(name, F.coalesce(f"more_{name}", F.array()))


def _shards(benchmark_df: DataFrame, shard_bytes: int) -> Iterator[DataFrame]:
    """Hash-partition the distinct items, adding shards until every multi-item shard fits in ``shard_bytes``."""
    items_df = benchmark_df.select(
        F.col("item_id").cast("string"), sanitise_text().alias("text")
    ).distinct()
    size_bytes = F.sum(F.octet_length(F.concat_ws(" ", "item_id", "text"))).alias(
        "size"
    )
    item_hash, n_shards = F.xxhash64("item_id", "text"), 1
    while True:
        shard_sizes_df = items_df.groupBy(F.pmod(item_hash, n_shards)).agg(
            size_bytes, F.count("*").alias("items")
        )
        largest_shard_bytes = (
            shard_sizes_df.where(F.col("items") > 1).agg(F.max("size")).first()[0] or 0
        )
        if largest_shard_bytes <= shard_bytes:
            return (
                items_df.where(F.pmod(item_hash, n_shards) == shard_id)
                for shard_id in range(n_shards)
            )
        n_shards = math.ceil(n_shards * largest_shard_bytes / shard_bytes)


def _tokenize(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """Return the normalised words of all texts in order, and the source text index of each word."""
    data, offsets = unpack_binary(texts)
    normalised = pack_binary(
        np.frombuffer(data.tobytes().translate(_NORMALISATION_TABLE), np.uint8), offsets
    )
    tokens = pc.ascii_split_whitespace(normalised.view(pa.large_string()))
    is_word = pc.greater(pc.binary_length(tokens.values), 0)
    return (
        tokens.values.filter(is_word),
        pc.list_parent_indices(tokens).filter(is_word).to_numpy(),
    )


def _group_by_text(
    values: pa.Array, text_indices: np.ndarray, n_texts: int
) -> pa.Array:
    return pa.ListArray.from_arrays(
        np.searchsorted(text_indices, np.arange(n_texts + 1)).astype(np.int32), values
    )
