"""Quality scoring that combines a document's text score with priors for its host and path.

A logistic regression over text ratios scores each document. Sites are then modelled with
hierarchical empirical Bayes: a path's mean quality is drawn around its host's mean, and a host's
around the corpus mean. The variance at each level is estimated from the corpus, so a site with few
documents is shrunk towards its parent level, and sites have no effect if they don't differ.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from surveystar.functions.values import clamp, row_sum
from surveystar.llm.corpus import MAX_EXAMPLES, labelled_sample, sanitise_text
from surveystar.llm.expressions import let
from surveystar.llm.text_statistics import RATIOS, all_ratios, ratio, text_counts
from surveystar.operators.lineage import materialize, materialize_with_metrics
from surveystar.operators.lookup import lookup_join

# Bounds on prior strength, in documents. The maximum is effectively infinite, for when between-group variance is zero.
_WEAKEST_PRIOR, _STRONGEST_PRIOR = 1.0, 1e15
# Clamp site priors so that a document's own text can always outweigh them.
_PRIOR_LIMITS = 0.01, 0.99
_NEWTON_STEPS = 25


@dataclass(frozen=True)
class TextClassifier:
    """A logistic regression over the square roots of the text ratios, with the base rate of good examples."""

    weights: tuple[float, ...]
    intercept: float
    good_share: float

    @classmethod
    def fit(
        cls, docs: DataFrame, labels: DataFrame, max_examples: int = MAX_EXAMPLES
    ) -> TextClassifier:
        """Fit ``labels.quality`` on at most ``max_examples`` documents. With no examples, every text scores 0.5."""
        sample = labelled_sample(docs, labels, "quality", max_examples)
        rows = sorted(
            sample.select(
                let(text_counts(F.col("text")), all_ratios), "label"
            ).collect()
        )
        if not rows:
            return cls((0.0,) * len(RATIOS), 0.0, 0.5)
        features = np.sqrt([row[0] for row in rows])
        is_good = np.array([row[1] for row in rows], float)
        mean = features.mean(axis=0)
        scale = np.maximum(features.std(axis=0), 0.01)
        *weights, intercept = _logistic_regression((features - mean) / scale, is_good)
        weights = weights / scale
        good_share = (is_good.sum() + 1) / (len(is_good) + 2)
        return cls(
            tuple(weights.tolist()),
            float(intercept - weights @ mean),
            float(good_share),
        )

    def log_odds(self, text: Column | str = "text") -> Column:
        """Return the log odds of good quality based on the text alone."""

        def weighted_sum(counts: Column) -> Column:
            return row_sum(
                weight * F.sqrt(ratio(counts, name))
                for name, weight in zip(RATIOS, self.weights)
            )

        return let(text_counts(sanitise_text(text)), weighted_sum) + self.intercept


def parse_site(url: Column | str) -> tuple[Column, Column]:
    """Extract a URL's host and top-level directory for :func:`score_quality`. Both are null for an invalid URL."""
    host = F.regexp_replace(
        F.lower(F.try_parse_url(url, F.lit("HOST"))), r"^(www|m)\.", ""
    )
    return host, F.regexp_extract(F.try_parse_url(url, F.lit("PATH")), "^/([^/]*)/", 1)


def score_quality(
    docs: DataFrame, classifier: TextClassifier, host: Column, path: Column
) -> DataFrame:
    """Return ``doc_id, host, path, text_score, host_prior, site_prior, score, kept`` for every row.

    All scores are probabilities of good quality. ``text_score`` uses only the text. The priors are
    leave-one-out to avoid double counting: ``host_prior`` uses the host's other paths, and
    ``site_prior`` also uses the path's other documents. ``score`` combines the text's likelihood
    ratio with ``site_prior``, and ``kept`` is true when it is at least 0.5.

    A null host or path is treated as an empty string. Duplicate rows and rows with null ids count
    like any other. Texts are scanned once and never shuffled, and sites of any size need only
    fixed-size aggregates.
    """
    site_cols = [
        F.coalesce(col.cast("string"), F.lit("")).alias(name)
        for name, col in (("host", host), ("path", path))
    ]
    scored = materialize(
        docs.select("doc_id", *site_cols, classifier.log_odds().alias("log_odds"))
    )
    scored = scored.withColumn("text_score", _sigmoid(F.col("log_odds")))
    path_stats, path_strength = _paths_with_host_priors(scored)

    site_prior = _shrink_to_prior(
        F.col("total") - F.col("text_score"),
        F.col("size") - 1,
        F.col("host_prior"),
        path_strength,
    )
    log_likelihood_ratio = F.col("log_odds") - _logit(F.lit(classifier.good_share))
    return (
        lookup_join(scored, path_stats, ["host", "path"], "inner")
        .withColumn("site_prior", clamp(site_prior, *_PRIOR_LIMITS))
        .withColumn(
            "score", _sigmoid(log_likelihood_ratio + _logit(F.col("site_prior")))
        )
        .select(
            "doc_id", "host", "path", "text_score", "host_prior", "site_prior", "score"
        )
        .withColumn("kept", F.col("score") >= 0.5)
    )


def _paths_with_host_priors(scored: DataFrame) -> tuple[DataFrame, float]:
    """Return each path's ``size``, ``total`` score and ``host_prior``, plus the prior's strength in documents."""
    size, total = F.col("size"), F.col("total")
    path_stats, path_metrics = materialize_with_metrics(
        scored.groupBy("host", "path").agg(
            F.count("*").cast("double").alias("size"),
            F.sum("text_score").alias("total"),
            F.var_pop("text_score").alias("variance"),
        ),
        variance=F.try_divide(F.sum(size * F.col("variance")), F.sum(size - 1)),
    )
    path_strength = _prior_strength(path_stats, ["host"], path_metrics["variance"])

    # Down-weight large paths: each path is a single draw from its host, regardless of its document count.
    weight = path_strength / (size + path_strength)
    host_stats, host_metrics = materialize_with_metrics(
        path_stats.groupBy("host").agg(
            F.sum(weight * size).alias("size"), F.sum(weight * total).alias("total")
        ),
        mean=F.try_divide(F.sum(total), F.sum(size)),
    )
    host_strength = _prior_strength(host_stats, [], path_metrics["variance"])

    leave_one_out = (
        F.col("host_total") - weight * total,
        F.col("host_size") - weight * size,
    )
    host_prior = _shrink_to_prior(
        *leave_one_out, F.lit(host_metrics["mean"]), host_strength
    ).alias("host_prior")
    with_hosts = lookup_join(
        path_stats,
        host_stats.toDF("host", "host_size", "host_total"),
        ["host"],
        "inner",
    )
    return (
        materialize(with_hosts.select("host", "path", "size", "total", host_prior)),
        path_strength,
    )


def _prior_strength(
    groups: DataFrame, parent_keys: Sequence[str], variance: float | None
) -> float:
    """Estimate the equivalent sample size, in documents, of a parent's mean used as a prior for its groups.

    This is the within-group ``variance`` divided by the variance of the true group means, which is
    estimated by the method of moments (DerSimonian and Laird, 1986).
    """
    size, total = F.col("size"), F.col("total")
    parents = groups.groupBy(*parent_keys).agg(
        (F.sum(total * total / size) - F.sum(total) ** 2 / F.sum(size)).alias(
            "scatter"
        ),
        (F.count("*") - 1).alias("freedom"),
        (F.sum(size) - F.sum(size * size) / F.sum(size)).alias("weight"),
    )
    sum_squares, dof, weight = (
        parents.where(F.col("freedom") > 0)
        .groupBy()
        .sum("scatter", "freedom", "weight")
        .first()
    )
    if variance is None or not dof or sum_squares <= dof * variance:
        return _STRONGEST_PRIOR
    return min(
        max(variance * weight / (sum_squares - dof * variance), _WEAKEST_PRIOR),
        _STRONGEST_PRIOR,
    )


def _logistic_regression(features: np.ndarray, targets: np.ndarray) -> np.ndarray:
    """Fit by Newton's method with a standard normal prior, and return the weights followed by the intercept."""
    design = np.column_stack([features, np.ones(len(features))])
    weights = np.zeros(design.shape[1])
    for _ in range(_NEWTON_STEPS):
        probs = (1 + np.tanh(design @ weights / 2)) / 2
        hessian = (design.T * (probs * (1 - probs))) @ design + np.eye(len(weights))
        weights += np.linalg.solve(hessian, design.T @ (targets - probs) - weights)
    return weights


def _shrink_to_prior(
    total: Column, size: Column, prior: Column, strength: float
) -> Column:
    return (total + strength * prior) / (size + strength)


def _sigmoid(log_odds: Column) -> Column:
    return (1 + F.tanh(log_odds / 2)) / 2


def _logit(probability: Column) -> Column:
    return F.log(probability / (1 - probability))
