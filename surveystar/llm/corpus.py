"""Corpus tables, fold assignment and bounded training samples for classifiers."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from surveystar.sources.dataset import table_path

SCHEMAS = {
    "documents": "doc_id bigint, text string, lang string, source string, n_chars bigint",
    "labels": "doc_id bigint, quality int, toxic int",
    "benchmark": "item_id bigint, text string",
}

# Default limit on the number of labelled documents used to train a classifier.
MAX_EXAMPLES = 20_000

_HASH_BUCKETS = 2**52


def read_corpus(
    spark: SparkSession, data_dir: str, table_name: str = "documents"
) -> DataFrame:
    """Read a corpus table with its declared schema."""
    return spark.read.schema(SCHEMAS[table_name]).parquet(
        table_path(data_dir, table_name)
    )


def sanitise_text(text: Column | str = "text") -> Column:
    """Replace null with an empty string and invalid UTF-8 with U+FFFD, as all operators expect."""
    return F.coalesce(F.make_valid_utf8(text), F.lit(""))


def in_fold(fold: int, n_folds: int) -> Column:
    """Return true where the CRC-32 of the ``doc_id`` string modulo ``n_folds`` is ``fold``, and false for null ids."""
    return (
        F.crc32(F.col("doc_id").cast("string").cast("binary")) % n_folds
    ).eqNullSafe(fold)


def labelled_sample(
    docs_df: DataFrame, labels_df: DataFrame, label_col: str, max_examples: int
) -> DataFrame:
    """Sample up to ``max_examples`` documents by id hash, returning ``text`` and a boolean ``label``.

    A document is eligible if its non-null values in ``label_col`` agree. Documents are deduplicated
    by ``doc_id``. Only ids are shuffled for sampling, and only the sampled ids are broadcast.
    """
    label = F.col(label_col).cast("boolean")
    label_bounds_df = labels_df.groupBy("doc_id").agg(
        F.min(label).alias("label"), F.max(label).alias("highest")
    )
    labelled_df = label_bounds_df.where(F.col("label") == F.col("highest")).join(
        docs_df.select("doc_id").distinct(), "doc_id", "semi"
    )

    # Downsample to about twice the limit first, so the final sort stays small regardless of label count.
    hash_bucket = F.pmod(F.xxhash64("doc_id"), _HASH_BUCKETS)
    candidates_df = labelled_df.where(
        hash_bucket / _HASH_BUCKETS * labelled_df.count() < 2 * max_examples
    )
    sampled_df = (
        candidates_df.orderBy(hash_bucket, "doc_id")
        .limit(max_examples)
        .select("doc_id", "label")
    )

    examples_df = docs_df.select("doc_id", sanitise_text().alias("text")).join(
        F.broadcast(sampled_df), "doc_id"
    )
    return (
        examples_df.groupBy("doc_id", "label")
        .agg(F.min("text").alias("text"))
        .select("text", "label")
    )
