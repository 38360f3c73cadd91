"""Test text metrics against a brute-force reference, and decision lists on synthetic and held-out labels."""

import random
import re
from collections import Counter

import numpy as np
from pyspark.sql import functions as F

from surveystar.llm import quality_rules
from surveystar.llm.corpus import in_fold, labelled_sample, read_corpus
from surveystar.llm.quality_rules import (
    Condition,
    DecisionList,
    Rule,
    assess_documents,
    filter_by_quality,
    learn_rules,
)
from tests.helpers import assert_same_rows, executed_plan, as_tuples
from tests.llm.corpora import EDGE_CASE_ROWS, documents, labels, random_prose

BASE_COLUMNS = [
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
    "base_failed",
    "kept",
]


def expected_quality_metrics(text):
    words = re.findall(r"[^ \t-\r]+", text)
    lines = [line for line in text.split("\n") if re.search(r"[^ \t-\r]", line)]
    trigrams = list(zip(words, words[1:], words[2:]))
    trigram_counts = Counter(trigrams)
    n_repeat_words = len(
        {
            i + offset
            for i, trigram in enumerate(trigrams)
            if trigram_counts[trigram] > 1
            for offset in range(3)
        }
    )
    failed = len(words) < 50 or 100 * n_repeat_words > 50 * len(words)
    n_symbols = sum(character in "#*$%&|<>" for character in text)
    return (
        len(words),
        sum(map(len, words)),
        n_symbols,
        len(lines) - len(set(lines)),
        n_repeat_words,
        failed,
        not failed,
    )


def test_counts_and_base_rules_match_brute_force(spark):
    rng = random.Random(0)
    repetitive_rows = [
        (100 + n, "".join(rng.choices("abc#  \n", k=4 * n))) for n in range(150)
    ]
    distinct_words = [f"w{n}" for n in range(50)]
    boundary_cases = [
        distinct_words[:49],
        distinct_words,
        distinct_words[:45] + distinct_words[:15],
        distinct_words[:44] + distinct_words[:15],
    ]
    rows = [
        *EDGE_CASE_ROWS,
        *repetitive_rows,
        *((300 + n, " ".join(words)) for n, words in enumerate(boundary_cases)),
    ]

    assessed_df = assess_documents(documents(spark, rows), DecisionList()).select(
        "doc_id", *BASE_COLUMNS
    )
    assert_same_rows(
        assessed_df,
        [(doc_id, *expected_quality_metrics(text or "")) for doc_id, text in rows],
    )


def test_first_matching_rule_applies_and_filter_preserves_columns(spark):
    uppercase_rule = Rule(
        (Condition("capital_share", True, 0.5), Condition("digit_share", False, 0.1))
    )
    rules = DecisionList(
        (uppercase_rule, Rule((Condition("symbol_share", True, 0.05),)))
    )
    symbol_heavy_text = random_prose(80).replace(" ", "# ")
    docs = documents(
        spark,
        enumerate(
            [
                random_prose(80),
                symbol_heavy_text.upper(),
                symbol_heavy_text,
                "TOO SHORT",
                None,
            ]
        ),
    )

    assert sorted(
        as_tuples(assess_documents(docs, rules).select("doc_id", "failed_rule", "kept"))
    ) == [
        (0, None, True),
        (1, "capital_share > 0.5 and digit_share <= 0.1", False),
        (2, "symbol_share > 0.05", False),
        (3, None, False),
        (4, None, False),
    ]
    assert_same_rows(filter_by_quality(docs, rules), docs.where("doc_id = 0"))


def test_sequential_covering_learns_conjunction_and_second_rule_despite_label_noise():
    rng = np.random.default_rng(0)
    examples = np.zeros(8_000, quality_rules._EXAMPLE_DTYPE)
    for name in examples.dtype.names[:-1]:
        examples[name] = rng.random(len(examples))
    true_labels = (examples["symbol_share"] > 0.6) & (
        examples["digit_share"] <= 0.4
    ) | (examples["capital_share"] > 0.9)
    examples["is_junk"] = true_labels ^ (rng.random(len(examples)) < 0.03)

    rules = list(quality_rules._sequential_covering(examples[:4_000], min_support=5))
    rejected = np.any([rule.covers(examples[4_000:]) for rule in rules], axis=0)
    assert np.mean(rejected == true_labels[4_000:]) > 0.99
    assert len(rules) <= 3 and sum(len(rule.conditions) for rule in rules) <= 8


def test_learned_rules_classify_held_out_documents_without_python_udfs_or_shuffle(
    spark, sample_dir
):
    docs = read_corpus(spark, sample_dir)
    labels_df = read_corpus(spark, sample_dir, "labels")
    assessed_df = assess_documents(
        docs, learn_rules(docs, labels_df.where(~in_fold(0, 3)))
    )
    held_out_df = assessed_df.where(~F.col("base_failed")).join(
        labels_df.where(in_fold(0, 3)), "doc_id"
    )
    pass_rates = dict(
        held_out_df.groupBy("quality").agg(F.avg(F.col("kept").cast("int"))).collect()
    )
    assert pass_rates[1] > 0.98 and pass_rates[0] < 0.15
    assert not re.search("Exchange|Python|Arrow", executed_plan(assessed_df))


def test_single_class_labels_produce_no_rules(spark):
    docs = documents(spark, ((n, random_prose(80, n)) for n in range(9)))
    assert (
        learn_rules(docs, labels(spark, "quality", [(n, 0) for n in range(9)]))
        == DecisionList()
    )


def test_labelled_sample_respects_limit_and_skips_invalid_labels(spark):
    docs = documents(
        spark, [*((n, f"text {n}") for n in range(200)), (0, "text 0"), (None, "no id")]
    )
    label_rows = [
        (0, 1),
        (0, 1),
        (1, 0),
        (1, 1),
        (2, None),
        (3, None),
        (3, 0),
        (999, 1),
        (None, 1),
    ]
    labels_df = labels(spark, "quality", label_rows)
    assert_same_rows(
        labelled_sample(docs, labels_df, "quality", 10),
        [("text 0", True), ("text 3", False)],
    )
    assert (
        labelled_sample(
            docs,
            labels(spark, "quality", [(n, 1) for n in range(2_000)]),
            "quality",
            30,
        ).count()
        == 30
    )
