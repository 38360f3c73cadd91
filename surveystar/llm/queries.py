"""Queries that run each operator on the full corpus tables with production settings."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from surveystar.llm import credentials
from surveystar.llm.corpus import in_fold, read_corpus
from surveystar.llm.decontamination import find_contamination
from surveystar.llm.language import LanguageProfiles, identify_languages
from surveystar.llm.licences import scan_licences
from surveystar.llm.packing import pack_documents
from surveystar.llm.quality_rules import assess_documents, learn_rules
from surveystar.llm.simhash import find_duplicate_groups
from surveystar.llm.site_quality import TextClassifier, score_quality
from surveystar.llm.token_files import read_documents, write_token_files
from surveystar.llm.tokens import byte_encoder, word_encoder
from surveystar.llm.toxicity import ToxicityModel, score_toxicity
from surveystar.storage import scratch_path


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's text counts and whether it passes the base rules and the learnt decision list."""
    docs = read_corpus(spark, data_dir)
    assessed = assess_documents(
        docs, learn_rules(docs, read_corpus(spark, data_dir, "labels"))
    )
    count_cols = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]
    return assessed.select("doc_id", *count_cols, "base_failed", "kept", "failed_rule")


def stated_licences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's declared licences and the passage that best matches a licence template."""
    return scan_licences(read_corpus(spark, data_dir))


def packed_pieces(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Return each document chunk's position in the packed training sequences and a checksum of its token ids."""
    return pack_documents(
        read_corpus(spark, data_dir), word_encoder(tokenizer_dir)
    ).drop("ids")


def near_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's SimHash fingerprint and the smallest id in its near-duplicate group."""
    groups = find_duplicate_groups(read_corpus(spark, data_dir))
    return groups.select(
        "doc_id",
        F.lpad(F.lower(F.hex("fingerprint")), 16, "0").alias("fingerprint"),
        "component_id",
    )


def predicted_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language. One fold in five is ``held_out`` when fitting the language profiles."""
    docs = read_corpus(spark, data_dir)
    held_out = in_fold(0, 5)
    predictions = identify_languages(docs, LanguageProfiles.fit(docs.where(~held_out)))
    return predictions.select(
        "doc_id", held_out.alias("held_out"), "lang_pred", "score"
    )


def token_file_contents(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Write all documents to Arrow token files, then read them back and return their offsets and checksums."""
    folder = scratch_path(spark, "tokens")
    write_token_files(read_corpus(spark, data_dir), byte_encoder(tokenizer_dir), folder)
    return read_documents(spark, folder).select(
        "doc_id", "start", "n_tokens", F.crc32("ids").alias("ids_crc32")
    )


def secret_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return per-kind counts and a digest of each document's strong secret matches, plus the spans of all findings.

    The span of an assignment runs from its keyword to the end of its value.
    """
    spans = credentials.full_match_spans("secrets")

    def format_spans(span_array: Column) -> Column:
        entries = F.transform(
            span_array,
            lambda span: F.concat_ws(":", span["kind"], span["start"], span["end"]),
        )
        return F.array_join(entries, ",")

    def count_secrets(kind: str) -> Column:
        return (
            F.size(F.filter("secrets", lambda secret: secret["kind"] == kind))
            .cast("long")
            .alias(f"n_{kind}")
        )

    return credentials.scan_secrets(read_corpus(spark, data_dir)).select(
        "doc_id",
        *(count_secrets(pattern.name) for pattern in credentials.STRONG_PATTERNS),
        F.sha2(format_spans(F.filter(spans, credentials.is_strong)), 256).alias(
            "base_sha256"
        ),
        format_spans(spans).alias("spans"),
    )


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's probability of good quality. One fold in three is ``held_out`` from the training labels.

    The table has no URLs, so ``source`` is used as the host and ``lang`` as the path.
    """
    docs = read_corpus(spark, data_dir)
    held_out = in_fold(1, 3)
    classifier = TextClassifier.fit(
        docs, read_corpus(spark, data_dir, "labels").where(~held_out)
    )
    scored = score_quality(docs, classifier, host=F.col("source"), path=F.col("lang"))
    component_cols = ["text_score", "host_prior", "site_prior"]
    return scored.select(
        "doc_id", held_out.alias("held_out"), "score", "kept", *component_cols
    )


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's probability of toxicity. One fold in three is ``held_out`` from the training labels."""
    docs = read_corpus(spark, data_dir)
    held_out = in_fold(1, 3)
    model = ToxicityModel.fit(
        docs, read_corpus(spark, data_dir, "labels").where(~held_out)
    )
    return score_toxicity(docs, model).select(
        "doc_id", held_out.alias("held_out"), "score", "predicted", "cues"
    )


def benchmark_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's count of words that overlap benchmark items and a digest of the matched item ids."""
    return find_contamination(
        read_corpus(spark, data_dir), read_corpus(spark, data_dir, "benchmark")
    ).select(
        "doc_id",
        "n_words",
        "n_hit",
        F.size("item_ids").cast("long").alias("n_items"),
        F.sha2(F.array_join("item_ids", ","), 256).alias("items_sha256"),
        "contaminated",
    )
