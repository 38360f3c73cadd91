"""Test hierarchical shrinkage of site quality scores and their accuracy on held-out labels."""

import pytest
from pyspark.sql import functions as F

from surveystar.llm.corpus import read_corpus
from surveystar.llm.queries import quality_scores
from surveystar.llm.site_quality import TextClassifier, score_quality, parse_site
from surveystar.llm.text_statistics import RATIOS
from tests.helpers import frame, as_tuples
from tests.llm.corpora import EDGE_CASE_ROWS, documents, labels

# Uses only the symbol ratio: confident on symbol-free and all-symbol text, with the decision boundary at 0.25.
SYMBOL_CLASSIFIER = TextClassifier(
    tuple(-8.0 * (name == "symbol_share") for name in RATIOS), 4.0, 0.5
)
GOOD, BAD, UNCLEAR = "fine", "####", "hmm#"


def test_ambiguous_text_score_follows_site_prior_weighted_by_site_size(spark, at_scale):
    sites = {
        "www.good.example/a/": [GOOD] * 30,
        "good.example/b/": [GOOD] * 29 + [BAD],
        "good.example/new/": [],
        "spam.example/a/": [BAD] * 30,
        "spam.example/b/": [BAD] * 28 + [GOOD] * 2,
        "spam.example/new/": [],
        "mixed.example/news/": [GOOD] * 27 + [BAD] * 3,
        "mixed.example/forum/": [GOOD] * 10 + [BAD] * 20,
        "tiny.example/": [BAD],
        "unknown.example/": [],
    }
    rows = [
        (None, text, f"https://{site}page")
        for site, texts in sites.items()
        for text in texts
    ]
    rows += [(doc_id, UNCLEAR, f"https://{site}x") for doc_id, site in enumerate(sites)]
    docs = frame(
        spark,
        "doc_id bigint, text string, url string",
        [*rows, (None, GOOD, "not a url"), (None, BAD, None)],
    )

    scored_df = score_quality(docs, SYMBOL_CLASSIFIER, *parse_site("url")).dropna(
        subset="doc_id"
    )
    scores = {
        site: score
        for site, (_, score) in zip(
            sites, sorted(as_tuples(scored_df.select("doc_id", "score")))
        )
    }
    assert scores["spam.example/a/"] < scores["spam.example/new/"] < 0.3
    assert scores["www.good.example/a/"] > scores["good.example/new/"] > 0.7
    assert scores["mixed.example/forum/"] < 0.5 < scores["mixed.example/news/"]
    assert (
        scores["spam.example/a/"] < scores["tiny.example/"] < scores["unknown.example/"]
    )
    assert scores["unknown.example/"] == pytest.approx(0.5, abs=0.1)


def test_edge_case_rows_get_neutral_score_without_labels(spark):
    docs = documents(spark, EDGE_CASE_ROWS)
    classifier = TextClassifier.fit(docs, labels(spark, "quality", [(1, None)]))
    scores = as_tuples(
        score_quality(docs, classifier, F.col("doc_id") % 2, F.lit(None)).select(
            "score"
        )
    )
    assert scores == [(pytest.approx(0.5),)] * len(EDGE_CASE_ROWS)


def test_accuracy_on_held_out_labels(spark, sample_dir):
    labels_df = read_corpus(spark, sample_dir, "labels")
    held_out_df = (
        quality_scores(spark, sample_dir).where("held_out").join(labels_df, "doc_id")
    )
    pass_rates = dict(
        held_out_df.groupBy("quality").agg(F.avg(F.col("kept").cast("int"))).collect()
    )
    assert pass_rates[1] > 0.97 and pass_rates[0] < 0.1
