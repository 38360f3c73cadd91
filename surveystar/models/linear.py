"""Linear models of country profiles: a PCA index, ridge imputation and an LDA classifier."""

from __future__ import annotations

from collections.abc import Sequence
from itertools import count

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from surveystar.functions.text import string_array_literal
from surveystar.functions.values import any_of, clamp, is_finite
from surveystar.functions.vectors import dot, argmin, array_literal
from surveystar.models.profiles import (
    FOLDS,
    Moments,
    Profiles,
    country_fold,
    compute_moments_by_group,
)
from surveystar.schema import year_columns

# Ridge penalty added to every sum of squares, in squared percentage points. It stabilises fits on
# very few countries and has less effect as the sample grows.
_RIDGE = 100.0


def principal_index(panel: DataFrame) -> DataFrame:
    """Score each country on the first principal component of the standardised profiles.

    The component's weights have a positive sum, and the scores have mean 50 and standard deviation 10.
    """
    profiles = Profiles.of(panel)
    weights = np.zeros(len(profiles.labels))
    offset = 0.0
    has_variance = profiles.ranges > 0
    # Products are summed in fixed point, so scale each label by its range to preserve precision when it barely varies.
    scaled = F.zip_with(
        profiles.centred(),
        array_literal(np.where(has_variance, profiles.ranges, 1)),
        lambda x, scale: x / scale,
    )
    if has_variance.any():
        (moments,) = compute_moments_by_group(
            profiles.rows, F.lit("all"), scaled, len(weights)
        ).values()
        covariance = (
            moments.scatter()[np.ix_(has_variance, has_variance)] / profiles.size
        )
        stddevs = np.sqrt(covariance.diagonal())
        variances, components = np.linalg.eigh(covariance / np.outer(stddevs, stddevs))
        first_component = (
            components[:, -1] if components[:, -1].sum() >= 0 else -components[:, -1]
        )
        weights[has_variance] = first_component / stddevs / np.sqrt(variances[-1])
        offset = float(weights @ moments.means())
    return profiles.rows.select(
        "country_name",
        F.size(F.array_compact("observed")).alias("labels_observed"),
        (50 + 10 * (dot(scaled, array_literal(weights)) - offset)).alias("score"),
    )


def complete_headlines(panel: DataFrame) -> DataFrame:
    """Estimate each headline series of every country from its other series by ridge regression.

    Predictions are out-of-fold, so a target value never leaks into its own estimate and the
    estimates can be evaluated against ``observed``.
    """
    profiles = Profiles.of(panel)
    num_features = len(profiles.labels)
    moments_by_fold = compute_moments_by_group(
        profiles.rows, country_fold(), F.col("observed"), num_features
    )
    training_moments = [
        Moments.pooled(
            (moments for fold, moments in moments_by_fold.items() if fold != held_out),
            num_features,
        )
        for held_out in range(FOLDS)
    ]
    means = _fold_parameters(
        [moments.means(default=50.0) for moments in training_moments]
    )
    coefficients = _fold_parameters(
        [_regress_each_on_others(moments) for moments in training_moments]
    )

    deviations = F.zip_with("observed", means, lambda x, mean: F.zeroifnull(x - mean))
    estimates = F.zip_with(
        means, coefficients, lambda mean, weights: mean + dot("deviations", weights)
    )
    series = F.arrays_zip(
        string_array_literal(profiles.labels).alias("series_name"),
        "observed",
        "estimate",
    )
    return (
        profiles.rows.withColumn("deviations", deviations)
        .withColumn("estimate", estimates)
        .select("country_name", F.inline(series))
        .withColumn("estimate", clamp(F.col("estimate"), 0, 100))
    )


def predict_income_groups(panel: DataFrame, register: DataFrame) -> DataFrame:
    """Predict each reporting country's income group from its profile by linear discriminant analysis.

    Predictions are out-of-fold, so ``predicted_group`` is an independent check on the register.
    A country without any headline series is imputed with the mean of every feature.
    """
    profiles = Profiles.of(panel)
    reports = panel.where(
        F.isnotnull("series_name") & any_of(map(is_finite, year_columns(panel)))
    )
    # The leading 1 is the intercept term. It also provides country counts when there are no headline series.
    num_features = len(profiles.labels) + 1
    features = F.array_prepend(
        F.coalesce(profiles.centred(), array_literal(np.zeros(num_features - 1))), 1.0
    )
    countries = (
        register.join(
            reports.select("country_name").distinct(), "country_name", "left_semi"
        )
        .join(profiles.rows, "country_name", "left")
        .select("country_name", "income_group", features.alias("features"))
    )

    # If all labelled countries fall in one fold, that fold has no training data, so retry with a new seed.
    for seed in count():
        group_key = F.struct(country_fold(seed).alias("fold"), "income_group")
        moments_by_key = compute_moments_by_group(
            countries.dropna(subset="income_group"),
            group_key,
            F.col("features"),
            num_features,
        )
        if (
            len({fold for fold, _ in moments_by_key}) > 1
            or sum(moments.counts[0, 0] for moments in moments_by_key.values()) < 2
        ):
            break
    groups = sorted({group for _, group in moments_by_key})

    def pool_training_moments(held_out: int, target_group: str) -> Moments:
        fold_moments = (
            moments
            for (fold, group), moments in moments_by_key.items()
            if fold != held_out and group == target_group
        )
        return Moments.pooled(fold_moments, num_features)

    # The last model is trained on all folds and is used for unlabelled countries.
    models = [
        _fit_discriminants(
            [pool_training_moments(fold, group) for group in groups], num_features
        )
        for fold in range(FOLDS + 1)
    ]
    model = F.when(F.isnull("income_group"), array_literal(models[-1])).otherwise(
        _fold_parameters(models, seed)
    )
    costs = F.transform(model, lambda weights: -dot("features", weights))
    prediction = F.when(
        F.array_min("costs") < np.inf,
        F.get(string_array_literal(groups), argmin(F.col("costs"))),
    )
    return countries.withColumn("costs", costs).select(
        "country_name", "income_group", prediction.alias("predicted_group")
    )


def _fold_parameters(parameters: Sequence[np.ndarray], seed: int = 0) -> Column:
    return F.get(array_literal(np.array(parameters)), country_fold(seed))


def _regress_each_on_others(moments: Moments) -> np.ndarray:
    """Return ridge coefficients where row ``i`` regresses feature ``i`` on all others, using one matrix inversion."""
    identity = np.eye(len(moments.counts))
    precision = np.linalg.inv(moments.scatter() + _RIDGE * identity)
    return identity - precision / precision.diagonal()[:, None]


def _fit_discriminants(
    class_moments: Sequence[Moments], num_features: int
) -> np.ndarray:
    """Return one row of LDA weights per class. The predicted class maximises the dot product with the features.

    A class without examples has an intercept of negative infinity.
    """
    sizes = np.array([moments.counts[0, 0] for moments in class_moments])
    class_means = np.array([moments.means() for moments in class_moments]).reshape(
        -1, num_features
    )[:, 1:]
    within_scatter = sum(
        (moments.scatter() for moments in class_moments), _RIDGE * np.eye(num_features)
    )[1:, 1:]
    coefficients = class_means @ np.linalg.inv(within_scatter) * sizes.sum()
    log_priors = np.log(sizes, where=sizes > 0, out=np.full(len(sizes), -np.inf))
    return np.column_stack(
        [log_priors - (coefficients * class_means).sum(axis=1) / 2, coefficients]
    )
