"""Imputation and forecasting of percentages for years in which they weren't measured."""

from __future__ import annotations

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from surveystar.functions.values import clamp
from surveystar.functions.vectors import from_fixed_point, array_literal, to_fixed_point
from surveystar.models.profiles import FOLDS, country_fold
from surveystar.operators.groups import SkewAwareGrouping, GroupOperations
from surveystar.operators.lineage import materialize
from surveystar.operators.reshape import (
    largest_percentages,
    select_years,
    unpivot_years,
)
from surveystar.schema import SERIES_KEY, last_two_years, year_column, panel_years

# Smoothing margin, in percentage points, that keeps the log-odds of 0 and 100 finite.
_LOG_ODDS_MARGIN = 1.0

# Log-odds shifts are clipped to this magnitude, as larger ones are more likely data errors than real changes.
_MAX_SHIFT = 1.5

# Weight of the prior (the mean shift across all series) in each series' shift, as a number of countries.
_PRIOR_COUNTRIES = 0.5

# Exponential decay of a survey's weight in the trend fit, per year of age.
_YEARLY_DECAY = 0.85

# Values of exactly 0 or 100 are usually placeholders, so the trend fit down-weights them by this factor.
_PLACEHOLDER_WEIGHT = 0.01


def estimate_later_year(panel: DataFrame) -> DataFrame:
    """Project each earlier-year percentage forward using its series' mean shift in the other countries.

    The shift is applied in log-odds, so its effect is smaller near 0 and 100. Series that few countries
    report are shrunk towards the mean shift of all series. No estimate uses later-year values from its
    own country, so estimates can be evaluated against the observed values without data leakage.
    """
    years = last_two_years(panel)
    earlier, later = map(year_column, years)
    shift = to_fixed_point(
        clamp(_to_log_odds(later) - _to_log_odds(earlier), -_MAX_SHIFT, _MAX_SHIFT)
    )

    def with_shifts(df: DataFrame, ops: GroupOperations) -> DataFrame:
        shifted = (
            ops.reduce(df, SERIES_KEY, largest_percentages)
            .dropna(subset=earlier)
            .withColumn("shift", shift)
        )
        return ops.with_totals(
            shifted, shift_sum=F.sum("shift"), shift_count=F.count("shift")
        )

    valid_df = select_years(panel, *years).dropna(subset=SERIES_KEY)
    series = materialize(
        SkewAwareGrouping.measure(valid_df, ["series_name"]).compute(
            valid_df, with_shifts
        )
    )

    others_sum = from_fixed_point(F.zeroifnull("shift_sum") - F.zeroifnull("shift"))
    others_count = F.col("shift_count") - F.isnotnull("shift").cast("int")
    mean_shift = (others_sum + _PRIOR_COUNTRIES * _out_of_fold_shift(series)) / (
        others_count + _PRIOR_COUNTRIES
    )
    estimate_col = f"estimate_{years[1]}"
    estimates = series.select(
        *SERIES_KEY,
        earlier,
        later,
        _to_percentage(_to_log_odds(earlier) + mean_shift).alias(estimate_col),
    )
    return estimates.withColumn(estimate_col, clamp(F.col(estimate_col), 0, 100))


def forecast(panel: DataFrame, min_years: int = 3) -> DataFrame:
    """Forecast each percentage series one year past the panel's last, using a recency-weighted linear trend.

    The backtest fits the same model to the years before the last. Series with values for fewer than
    ``min_years`` of those years are dropped.
    """
    last_year = panel_years(panel)[-1]
    year, value = F.col("year"), F.col("value")

    def predict_trend(target_year: int) -> Column:
        weight = F.when(year < target_year, F.col("weight"))
        time = year - target_year
        mean_time, mean_value, mean_square, mean_product = (
            F.sum(weight * term) / F.sum(weight)
            for term in (time, value, time * time, time * value)
        )
        slope = F.try_divide(
            mean_product - mean_time * mean_value, mean_square - mean_time * mean_time
        )
        return mean_value - slope * mean_time

    weight = F.pow(_YEARLY_DECAY, last_year - year) * F.when(
        value.isin(0, 100), _PLACEHOLDER_WEIGHT
    ).otherwise(1.0)
    target_years = {
        f"backtest_{last_year}": last_year,
        f"forecast_{last_year + 1}": last_year + 1,
    }
    return (
        unpivot_years(largest_percentages(panel))
        .dropna(subset="value")
        .withColumn("weight", weight)
        .groupBy(*SERIES_KEY)
        .agg(
            F.count_if(year < last_year).alias("earlier_years"),
            F.max(F.when(year == last_year, value)).alias(f"actual_{last_year}"),
            *(
                predict_trend(target_year).alias(name)
                for name, target_year in target_years.items()
            ),
        )
        .where(F.col("earlier_years") >= min_years)
        .withColumns({name: clamp(F.col(name), 0, 100) for name in target_years})
        .drop("earlier_years")
    )


def _out_of_fold_shift(series: DataFrame) -> Column:
    """Return the mean ``shift`` across all series, excluding countries in the current row's fold."""
    fold_totals = np.zeros((FOLDS, 2))
    folds = (
        series.dropna(subset="shift")
        .groupBy(country_fold())
        .agg(from_fixed_point(F.sum("shift")), F.count("*"))
    )
    for fold, *totals in folds.collect():
        fold_totals[fold] = totals
    sums, counts = ((1 - np.eye(FOLDS)) @ fold_totals).T
    return F.get(array_literal(sums / np.maximum(counts, 1)), country_fold())


def _to_log_odds(percentage_col: str) -> Column:
    return F.log(
        (F.col(percentage_col) + _LOG_ODDS_MARGIN)
        / (100 + _LOG_ODDS_MARGIN - F.col(percentage_col))
    )


def _to_percentage(log_odds: Column) -> Column:
    return (100 + 2 * _LOG_ODDS_MARGIN) / (1 + F.exp(-log_odds)) - _LOG_ODDS_MARGIN
