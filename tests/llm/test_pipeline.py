"""Test the pipeline on synthetic data and every query on empty and edge-case tables."""

from concurrent.futures import ThreadPoolExecutor

import numpy as np
import pytest
from tokenizers import Tokenizer

import corpus_pipeline
from surveystar.catalog import get_package_queries
from surveystar.llm.tokens import TOKEN_ID_DTYPE
from surveystar.operators.lineage import materialize
from tests.helpers import simulate_interrupt
from tests.llm.corpora import EDGE_CASE_ROWS, documents, random_prose, write_corpus

QUERIES = {**get_package_queries("llm"), "pipeline": corpus_pipeline.run}

EDGE_CASE_TABLES = {
    "documents": [
        (doc_id, text, *(("en", "site", 1) if doc_id == 5 else [None] * 3))
        for doc_id, text in EDGE_CASE_ROWS
    ],
    "labels": [
        (0, 0, 1),
        (1, 1, 0),
        (2, None, None),
        (13, 1, 1),
        (13, 1, 1),
        (14, 0, 0),
        (None, 1, 1),
    ],
    "benchmark": [(1, None), (None, "two words"), (2, "")],
}


@pytest.mark.parametrize("tables", [{}, EDGE_CASE_TABLES], ids=["empty", "odd"])
def test_every_query_returns_all_doc_ids(spark, tmp_path, tables):
    corpus_dir = write_corpus(tmp_path, **tables)
    with ThreadPoolExecutor(4) as pool:
        results = dict(
            zip(
                QUERIES,
                pool.map(
                    lambda query: query(spark, corpus_dir).toArrow(), QUERIES.values()
                ),
            )
        )
    all_doc_ids = {row[0] for row in tables.get("documents", [])}
    assert set(results.pop("pipeline")["doc_id"].to_pylist()) == all_doc_ids & {
        13,
        14,
        None,
    }
    for name, result in results.items():
        assert set(result["doc_id"].to_pylist()) == all_doc_ids, name


def test_each_stage_transforms_rows_and_preserves_schema(
    spark, tmp_path, tokenizer_dir
):
    benchmark_text = random_prose(30, seed=777)
    texts = {n: random_prose(300, n) for n in range(10)} | {
        n: random_prose(300, n).replace(" ", "### ") for n in range(10, 16)
    }
    texts |= {
        20: "too short",
        21: texts[1].upper(),
        22: f"{random_prose(99, 22)} {benchmark_text}",
    }
    # This password is fake.
    texts[23] = f"password=hunter22 {random_prose(99)}"
    corpus_dir = write_corpus(
        tmp_path,
        labels=[(n, int(n < 10), 0) for n in range(15)],
        benchmark=[(1, benchmark_text)],
    )

    docs, dropped_ids = documents(spark, texts.items()), []
    for _, stage in corpus_pipeline.STAGES[:-1]:
        output_df = materialize(stage(spark, docs, corpus_dir))
        assert output_df.dtypes == docs.dtypes
        dropped_ids.append(
            {row.doc_id for row in docs.join(output_df, "doc_id", "anti").collect()}
        )
        docs = output_df
    assert dropped_ids == [{*range(10, 16), 20}, {21}, {22}, set()]

    segments = (
        corpus_pipeline.STAGES[-1][1](spark, docs, corpus_dir)
        .orderBy("start")
        .collect()
    )
    assert {segment.doc_id for segment in segments} == {*range(10), 23}
    ids = np.frombuffer(
        b"".join(segment.ids for segment in segments if segment.doc_id == 23),
        TOKEN_ID_DTYPE,
    ).tolist()
    tokenizer = Tokenizer.from_file(str(tokenizer_dir / "word_bpe_49k.json"))
    assert ids == [
        *tokenizer.encode(
            f"password=[REDACTED] {random_prose(99)}", add_special_tokens=False
        ).ids,
        1,
    ]


def test_interrupted_run_resumes_after_last_completed_stage(
    spark, tmp_path, monkeypatch
):
    texts = [
        random_prose(80, 1),
        random_prose(80, 1),
        random_prose(80, 2),
        random_prose(80, 3),
        "too short",
    ]
    rows = [(n, text, "en", "site", len(text)) for n, text in enumerate(texts)]
    corpus_dir = write_corpus(tmp_path, documents=rows, benchmark=[(1, texts[2])])
    output_dir = tmp_path / "out"
    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(
            corpus_pipeline, "drop_contaminated", lambda *_: simulate_interrupt()
        )
        corpus_pipeline.run_pipeline(spark, corpus_dir, str(output_dir))
    completed_paths = {str(path) for path in output_dir.glob("*-*")}

    reports = list(
        corpus_pipeline.run_pipeline(spark, corpus_dir, str(output_dir)).values()
    )
    assert [report["rows"] for report in reports] == [4, 3, 2, 2, 2]
    assert {report["path"] for report in reports[:2]} == completed_paths
    assert {
        segment.doc_id for segment in spark.read.parquet(reports[-1]["path"]).collect()
    } == {0, 3}
    with pytest.raises(ValueError, match="was made from"):
        corpus_pipeline.run_pipeline(spark, write_corpus(output_dir), str(output_dir))
