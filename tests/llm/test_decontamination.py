"""Test Wu-Manber search and the contamination report against brute-force and SQL references."""

import random
import re

import duckdb
import numpy as np
import pyarrow as pa
import pytest

from surveystar.llm import wu_manber
from surveystar.llm.decontamination import (
    SHARD_BYTES,
    drop_contaminated,
    find_contamination,
)
from surveystar.llm.queries import benchmark_overlap
from surveystar.llm.wu_manber import PatternSet
from surveystar.statements import load_statement
from tests.helpers import assert_same_rows, executed_plan, frame, as_tuples
from tests.llm.corpora import EDGE_CASE_ROWS, documents, random_prose


def words(text):
    return tuple(re.findall(rb"[a-z0-9\x80-\xff]+", (text or "").encode().lower()))


def overlap(text, items):
    doc_words = words(text)
    hit_positions = set()
    matched_ids = set()
    for item_id, item_words in (
        (item_id, words(item_text)) for item_id, item_text in items
    ):
        size = min(len(item_words), 13)
        ngrams = {
            item_words[i : i + size]
            for i in range(len(item_words) - size + 1)
            if item_words
        }
        starts = [i for i in range(len(doc_words)) if doc_words[i : i + size] in ngrams]
        hit_positions.update(
            start + offset for start in starts for offset in range(size)
        )
        matched_ids.update([str(item_id)] if starts and item_id is not None else [])
    return (
        len(doc_words),
        len(hit_positions),
        sorted(hit_positions),
        sorted(matched_ids),
        len(hit_positions) > 0 and 20 * len(hit_positions) >= len(doc_words),
    )


@pytest.mark.parametrize("length", [1, 2, 5, 13])
@pytest.mark.parametrize("hashes_collide", [False, True])
def test_pattern_search_matches_brute_force(monkeypatch, length, hashes_collide):
    if hashes_collide:
        monkeypatch.setattr(wu_manber, "_GOLDEN_RATIO", np.uint64(0))
    source, text = (
        np.random.default_rng(size).integers(0, 2, size) for size in (60, 3_000)
    )
    ends = np.arange(length - 1, len(source))
    patterns = PatternSet(source, ends, length)
    match_ends, pattern_ids = patterns.find(text)
    match_indices, members = patterns.members(pattern_ids)

    windows = np.lib.stride_tricks.sliding_window_view
    expected = np.argwhere(
        (windows(text, length)[:, None] == windows(source, length)).all(axis=2)
    )
    assert sorted(zip(match_ends[match_indices] - length + 1, members)) == sorted(
        map(tuple, expected)
    )


def test_shift_table_skips_most_of_unrelated_text(monkeypatch):
    patterns = PatternSet(np.arange(500), np.arange(12, 500), 13)
    lookup_counts = []
    original_slots = patterns._slots
    monkeypatch.setattr(
        patterns,
        "_slots",
        lambda symbols, ends: lookup_counts.append(len(ends))
        or original_slots(symbols, ends),
    )
    patterns.find(np.random.default_rng(0).integers(0, 500, 50_000))
    assert sum(lookup_counts) < 50_000 / 8


@pytest.mark.parametrize("shard_bytes", [SHARD_BYTES, 500])
def test_report_matches_brute_force_with_single_and_multiple_shards(spark, shard_bytes):
    rng = random.Random(0)
    items = [(n, random_prose(30, 50 + n)) for n in (2, 10, 33)]
    items += [
        (4, "Two, words"),
        (5, "STRAßE"),
        (6, "?!"),
        (7, None),
        (None, "x"),
        (9, items[0][1]),
        items[1],
    ]

    def sample_excerpt():
        start = rng.randrange(15)
        return " ".join(
            rng.choice(items[:3])[1]
            .upper()
            .split()[start : start + rng.randint(11, 16)]
        )

    rows = [
        *EDGE_CASE_ROWS,
        *(
            (
                100 + n,
                f"{sample_excerpt()} {sample_excerpt()} {random_prose(10 * n, n)}-{sample_excerpt()}",
            )
            for n in range(80)
        ),
    ]
    rows += [
        (20, "ends in two"),
        (21, "words start"),
        (22, "x " + "y " * 19),
        (23, "x " + "y " * 20),
    ]
    docs = documents(spark, rows)
    benchmark_df = frame(spark, "item_id bigint, text string", items)

    actual = [
        (
            doc_id,
            n_words,
            n_hits,
            [i for span in spans for i in range(span["start"], span["end"])],
            *rest,
        )
        for doc_id, n_words, n_hits, spans, *rest in as_tuples(
            find_contamination(docs, benchmark_df, shard_bytes=shard_bytes)
        )
    ]
    expected = [(doc_id, *overlap(text, items)) for doc_id, text in rows]
    assert_same_rows(actual, expected)
    clean_rows = [
        row for row, (*_, contaminated) in zip(rows, expected) if not contaminated
    ]
    assert_same_rows(
        drop_contaminated(docs, benchmark_df, shard_bytes=shard_bytes),
        documents(spark, clean_rows),
    )


def test_query_matches_reference_sql_without_shuffle(spark, sample_dir):
    with duckdb.connect() as connection:
        for name in ("documents", "benchmark"):
            connection.execute(
                f"CREATE VIEW {name} AS FROM '{sample_dir}/{name}.parquet'"
            )
        expected = pa.table(connection.sql(load_statement("llm/benchmark_overlap")))
    result_df = benchmark_overlap(spark, sample_dir)
    assert [(f.name, f.type) for f in result_df.toArrow().schema] == [
        (f.name, f.type) for f in expected.schema
    ]
    assert_same_rows(result_df, expected)
    assert any(
        expected["contaminated"].to_pylist()
    ) and "Exchange" not in executed_plan(result_df)
