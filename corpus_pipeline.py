"""Pipeline that turns raw documents into packed training sequences.

Each stage takes a SparkSession, the previous stage's output and the directory of the corpus
tables. Every stage except the last returns exactly its input columns, regardless of their names.
Texts are processed in full, null text is treated as empty, and empty input yields empty output.
"""

from __future__ import annotations

import argparse
import json
from typing import Any
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession

from surveystar.llm.corpus import read_corpus
from surveystar.llm.credentials import redact_secrets
from surveystar.llm.decontamination import drop_contaminated
from surveystar.llm.packing import pack_documents
from surveystar.llm.quality_rules import filter_by_quality, learn_rules
from surveystar.llm.simhash import drop_near_duplicates
from surveystar.llm.tokens import word_encoder
from surveystar.operators.lineage import RowCounter, materialize, release
from surveystar.session import build_session
from surveystar.sources.markers import JobMarkers
from surveystar.storage import scratch_scope


def filter_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents rejected by the base rules or by a decision list trained on the labelled ``docs``.

    Empty texts are dropped as too short. Duplicate rows and null ids get no special handling.
    """
    return filter_by_quality(
        docs, learn_rules(docs, read_corpus(spark, sf_dir, "labels"))
    )


def deduplicate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the document with the smallest id in each cluster of SimHash near-duplicates.

    Texts with no words form one cluster. Exactly one row per cluster is kept, even with duplicate or null ids.
    """
    return drop_near_duplicates(docs)


def decontaminate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents in which at least 5% of the content overlaps the benchmark.

    Empty texts count as uncontaminated. Duplicate rows and null ids get no special handling.
    """
    return drop_contaminated(docs, read_corpus(spark, sf_dir, "benchmark"))


def redact(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Redact all secrets and any parts linked to them, without dropping rows.

    ``n_chars`` is updated when the text changes. All other rows, including those with null text, are unchanged.
    """
    return redact_secrets(docs)


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack document tokens into sequences, returning one row per chunk with its position and token ids.

    An empty text yields only the end-of-document token. Duplicate rows and null ids get no special handling.
    """
    return pack_documents(docs, word_encoder())


STAGES = [
    ("quality_rules", filter_quality),
    ("simhash_near_dedup", deduplicate),
    ("benchmark_decontamination", decontaminate),
    ("secret_scans", redact),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on ``documents``, materializing each result as Parquet and then releasing the previous one."""
    docs = read_corpus(spark, sf_dir)
    for _, stage in STAGES:
        previous = docs
        docs = materialize(stage(spark, docs, sf_dir))
        release(previous)
    return docs


def run_pipeline(
    spark: SparkSession, sf_dir: str, output: str
) -> dict[str, dict[str, Any]]:
    """Run all stages, write their results under ``output`` and return each stage's ``input``, ``path`` and ``rows``.

    A rerun resumes after the last completed stage, so a multi-day run can recover from an application
    failure. Each attempt writes to a new directory, and nothing in ``output`` is deleted.
    An ``output`` is tied to one corpus directory, whose tables must not change between attempts.
    """
    markers = JobMarkers(spark, f"{output}/_stages")
    reports = {}
    docs = read_corpus(spark, sf_dir)
    input_path = sf_dir.rstrip("/")
    for name, stage in STAGES:
        if not markers.is_complete(name):
            path = f"{output}/{name}-{uuid4().hex[:8]}"
            row_counter = RowCounter()
            with scratch_scope(spark):
                row_counter.watch(stage(spark, docs, sf_dir)).write.parquet(path)
            markers.complete(
                name, {"input": input_path, "path": path, "rows": row_counter.total}
            )
        reports[name] = report = markers.require(name)
        if report["input"] != input_path:
            raise ValueError(
                f"{name} in {output} was made from {report['input']}, not from {input_path}"
            )
        docs = spark.read.parquet(report["path"])
        input_path = report["path"]
    return reports


def main() -> None:
    """Call :func:`run_pipeline` from the command line and print its report as JSON."""
    parser = argparse.ArgumentParser(
        description="Turn raw documents into packed training sequences."
    )
    parser.add_argument(
        "--data", required=True, help="the folder of documents, labels and benchmark"
    )
    parser.add_argument(
        "--output",
        required=True,
        help="where the results go; name it again to resume a run",
    )
    args = parser.parse_args()
    print(
        json.dumps(
            run_pipeline(build_session("corpus-pipeline"), args.data, args.output),
            indent=2,
        )
    )


if __name__ == "__main__":
    main()
