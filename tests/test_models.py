"""Test deterministic models against NumPy references, and the rest against naive baselines on held-out values."""

from collections import Counter, defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F

from surveystar.analysis.headlines import Headlines
from surveystar.models import (
    clustering,
    effects,
    linear,
    peers,
    projection,
    queries,
    themes,
)
from surveystar.models.profiles import country_fold
from surveystar.sources.dataset import read_table
from surveystar.statements import load_statement
from tests.helpers import (
    HISTORY_YEARS,
    query_duckdb,
    assert_same_rows,
    parametrize_queries,
    frame,
    as_tuples,
    scratch_tables,
    read_table_rows,
    written_plans,
)


def run_reference_sql(data_dir, name):
    return as_tuples(query_duckdb(data_dir, load_statement(name)))


def observed_headlines(data_dir):
    """Return the countries, the headline labels, and a country-by-label matrix with NaN for missing values."""
    labels = [
        label for (label,) in run_reference_sql(data_dir, "analysis/headline_labels")
    ]
    values = {
        (name, label): value
        for name, label, value in run_reference_sql(data_dir, "analysis/usable_values")
        if label in labels
    }
    countries = sorted({name for name, _ in values})
    return (
        countries,
        labels,
        np.array(
            [
                [values.get((name, label), np.nan) for label in labels]
                for name in countries
            ]
        ),
    )


def impute_means(observed):
    return np.where(np.isnan(observed), np.nanmean(observed, axis=0), observed)


def panel_from_profiles(spark, profiles):
    """Return a panel with one country per row of ``profiles``, along with the country names."""
    countries = [f"Land {i:05d}" for i in range(len(profiles))]
    rows = [
        (name, f"Series {j} (%)", None, value)
        for name, profile in zip(countries, profiles)
        for j, value in enumerate(profile)
    ]
    return frame(spark, "panel_rows", rows), countries


def mean_absolute_error(pairs):
    return np.mean(
        [abs(predicted - actual) for predicted, actual in pairs if actual is not None]
    )


def with_2022_changed(panel_df, condition):
    return panel_df.withColumn(
        "y2022", F.when(condition, 100 - F.col("y2022")).otherwise(F.col("y2022"))
    )


def test_headlines_exclude_labels_duplicated_in_few_countries(spark):
    duplicate_rows = [
        ("Land 0", f"Repeated {n}", None, 1.0) for n in range(30) for _ in range(9)
    ]
    common_rows = [(f"Land {n}", "Common", None, 1.0) for n in range(3)]
    assert Headlines.of(
        frame(spark, "panel_rows", duplicate_rows + common_rows), count=1
    ).labels == ["Common"]


@parametrize_queries("principal_country_index")
def test_principal_index_matches_svd(result, folder):
    countries, _, observed = observed_headlines(folder)
    non_constant = impute_means(observed)[
        :, np.nanmin(observed, axis=0) < np.nanmax(observed, axis=0)
    ]
    standardized = (non_constant - non_constant.mean(axis=0)) / non_constant.std(axis=0)
    weights = np.linalg.svd(standardized, full_matrices=False).Vh[0]
    scores = standardized @ weights * np.sign(weights.sum())
    expected = zip(
        countries,
        np.isfinite(observed).sum(axis=1).tolist(),
        (50 + 10 * scores / scores.std()).tolist(),
    )
    assert_same_rows(result, expected)


def test_principal_index_is_fifty_for_constant_features(spark):
    panel_df, countries = panel_from_profiles(spark, [[0.1, 70.0]] * 3)
    assert_same_rows(
        linear.principal_index(panel_df), [(name, 2, 50.0) for name in countries]
    )


def test_country_effects_match_normal_equations_solution(spark, data_dir, monkeypatch):
    monkeypatch.setattr(effects, "LIST_LENGTH", 50)
    rows = [
        (name, label, value)
        for name, label, _, value in run_reference_sql(
            data_dir, "operators/largest_percentages"
        )
    ]
    names, labels, values = zip(*(row for row in rows if row[2] is not None))
    countries, country_idx = np.unique(np.array(names, object), return_inverse=True)
    _, label_idx = np.unique(np.array(labels, object), return_inverse=True)
    centred = np.array(values) - np.mean(values)

    adjacency = np.zeros((country_idx.max() + 1, label_idx.max() + 1))
    adjacency[country_idx, label_idx] = 1
    label_weights = adjacency / (adjacency.sum(axis=0) + 5)
    normal_matrix = np.diag(adjacency.sum(axis=1) + 5) - label_weights @ adjacency.T
    solution = np.linalg.solve(
        normal_matrix,
        np.bincount(country_idx, centred)
        - label_weights @ np.bincount(label_idx, centred),
    )

    actual = sorted(as_tuples(queries.country_series_effects(spark, data_dir)))
    assert [row[:2] for row in actual] == list(zip(countries, np.bincount(country_idx)))
    assert [row[2] for row in actual] == pytest.approx(
        np.mean(values) + solution, abs=1e-5
    )


def assert_clusters_are_consistent(result, countries, profiles):
    """Validate the clustering and return each profile's cluster ID and its distances to all centroids."""
    names, cluster_ids, distances = map(np.array, zip(*sorted(as_tuples(result))))
    assert list(names) == countries and set(cluster_ids) == set(range(5))
    centroids = np.array(
        [profiles[cluster_ids == cluster_id].mean(axis=0) for cluster_id in range(5)]
    )
    centroid_distances = np.linalg.norm(profiles[:, None] - centroids, axis=2)
    assert distances == pytest.approx(
        centroid_distances[np.arange(len(names)), cluster_ids], abs=1e-7
    )
    return cluster_ids, centroid_distances


@parametrize_queries("cluster_countries")
def test_clusters_converge_and_beat_quantile_baseline(result, folder):
    countries, _, observed = observed_headlines(folder)
    profiles = impute_means(observed)
    cluster_ids, centroid_distances = assert_clusters_are_consistent(
        result, countries, profiles
    )

    bins = np.array_split(profiles[np.argsort(profiles.mean(axis=1))], 5)
    assert np.mean(centroid_distances.argmin(axis=1) == cluster_ids) >= 0.95
    assert (
        centroid_distances[np.arange(len(cluster_ids)), cluster_ids] ** 2
    ).sum() <= sum(len(b) * b.var(axis=0).sum() for b in bins)


def test_no_empty_clusters_when_most_profiles_are_identical(spark):
    profiles = np.array(
        [[50.0, 50.0]] * 60 + [[50.0, 51.0], [51.0, 50.0], [49.0, 51.0], [90.0, 90.0]]
    )
    panel_df, countries = panel_from_profiles(spark, profiles)
    assert_clusters_are_consistent(
        clustering.cluster_profiles(panel_df), countries, profiles
    )


def peer_recall(result, countries, profiles, k=5):
    """Validate the result and return the fraction of peers no farther than the exact k-th nearest neighbour."""
    country_index = {name: i for i, name in enumerate(countries)}
    peers_by_country = defaultdict(list)
    for name, *peer in sorted(as_tuples(result)):
        peers_by_country[name].append(peer)
    assert list(peers_by_country) == countries

    num_peers, hits = min(k, len(countries) - 1), []
    for name in countries:
        ranks, peer_names, distances = zip(*peers_by_country[name])
        exact_distances = np.linalg.norm(
            profiles - profiles[country_index[name]], axis=1
        )
        assert (
            ranks == tuple(range(1, num_peers + 1))
            and len(set(peer_names) - {name}) == num_peers
        )
        assert (
            list(distances)
            == sorted(distances)
            == pytest.approx(
                [exact_distances[country_index[p]] for p in peer_names], abs=1e-9
            )
        )
        hits += [
            distance <= np.partition(exact_distances, num_peers)[num_peers] + 1e-9
            for distance in distances
        ]
    return np.mean(hits)


@parametrize_queries("approx_peer_countries")
def test_approximate_peers_have_high_recall(result, folder):
    countries, _, observed = observed_headlines(folder)
    assert peer_recall(result, countries, impute_means(observed)) >= 0.9


def test_peer_recall_stays_high_when_countries_far_exceed_window_size(spark):
    random_profiles = np.random.default_rng(1).uniform(0, 100, size=(4000, 8))
    profiles = np.concatenate(
        [random_profiles, np.repeat(random_profiles[:1], 2000, axis=0)]
    )
    panel_df, countries = panel_from_profiles(spark, profiles)
    assert (
        peer_recall(peers.nearest_peers(panel_df, window=32), countries, profiles)
        >= 0.9
    )


def test_all_other_countries_are_peers_in_small_panel(spark):
    profiles = np.array([[1.0], [2.0], [2.0]])
    panel_df, countries = panel_from_profiles(spark, profiles)
    assert peer_recall(peers.nearest_peers(panel_df), countries, profiles) == 1
    assert peers.nearest_peers(panel_from_profiles(spark, profiles[:1])[0]).isEmpty()


@parametrize_queries("complete_headline_series")
def test_estimates_every_headline_for_every_country(result, folder):
    countries, labels, observed = observed_headlines(folder)
    rows = as_tuples(result)
    cells = [
        (name, *cell)
        for name, values in zip(countries, observed.tolist())
        for cell in zip(labels, values)
    ]
    assert_same_rows(
        [row[:3] for row in rows],
        [(*key, None if np.isnan(value) else value) for *key, value in cells],
    )
    assert all(0 <= row[3] <= 100 for row in rows)


def test_headline_estimates_beat_mean_baseline_without_target_leakage(
    spark, sample_dir
):
    panel_df = read_table(spark, sample_dir, "panel_rows")
    rows = as_tuples(linear.complete_headlines(panel_df))
    _, labels, observed = observed_headlines(sample_dir)
    means = dict(zip(labels, np.nanmean(observed, axis=0)))
    baseline_mae = mean_absolute_error(
        (means[label], actual) for _, label, actual, _ in rows
    )
    assert (
        mean_absolute_error((estimate, actual) for *_, actual, estimate in rows)
        <= 0.7 * baseline_mae
    )

    name, label, _, estimate = min(row for row in rows if row[2] is not None)
    is_target = (F.col("country_name") == name) & (F.col("series_name") == label)
    assert (
        linear.complete_headlines(with_2022_changed(panel_df, is_target))
        .where(is_target)
        .first()["estimate"]
        == estimate
    )


@parametrize_queries("impute_missing_wave")
def test_imputes_later_wave_for_every_earlier_percentage(result, folder):
    rows = as_tuples(result)
    expected = [
        row
        for row in run_reference_sql(folder, "operators/largest_percentages")
        if row[2] is not None
    ]
    assert_same_rows([row[:4] for row in rows], expected)
    assert all(0 <= row[4] <= 100 for row in rows)


def test_imputation_beats_forward_fill_without_same_country_leakage(spark, sample_dir):
    panel_df = read_table(spark, sample_dir, "panel_rows")
    rows = as_tuples(projection.estimate_later_year(panel_df))
    baseline_mae = mean_absolute_error(
        (earlier, later) for _, _, earlier, later, _ in rows
    )
    assert (
        mean_absolute_error((estimate, later) for *_, later, estimate in rows)
        <= 0.8 * baseline_mae
    )

    ((name, _),) = Counter(row[0] for row in rows).most_common(1)
    is_target = F.col("country_name") == name
    perturbed_df = projection.estimate_later_year(
        with_2022_changed(panel_df, is_target)
    ).where(is_target)
    assert set(as_tuples(perturbed_df.select("series_name", "estimate_2022"))) == {
        (r[1], r[4]) for r in rows if r[0] == name
    }


def observed_years(data_dir):
    """Return the maximum value per year for each percentage series with at least three surveys before 2022."""
    series = defaultdict(dict)
    for name, label, *values in read_table_rows(data_dir, "panel_history"):
        for year, value in zip(HISTORY_YEARS, values):
            if (
                name is not None
                and "(%" in (label or "")
                and value is not None
                and 0 <= value <= 100
            ):
                series[name, label][year] = max(
                    value, series[name, label].get(year, value)
                )
    return {
        key: years for key, years in series.items() if len(years.keys() - {2022}) >= 3
    }


@parametrize_queries("forecast_next_year")
def test_forecasts_every_series_with_at_least_three_surveys(result, folder):
    rows = as_tuples(result)
    expected = [
        (*key, years.get(2022)) for key, years in observed_years(folder).items()
    ]
    assert_same_rows([row[:3] for row in rows], expected)
    assert all(0 <= value <= 100 for row in rows for value in row[3:])


def test_backtest_beats_forward_fill_without_holdout_year_leakage(spark, sample_dir):
    panel_df = read_table(spark, sample_dir, "panel_history")
    series = observed_years(sample_dir)
    rows = as_tuples(projection.forecast(panel_df))
    baseline_mae = mean_absolute_error(
        (years[max(years.keys() - {2022})], years.get(2022))
        for years in series.values()
    )
    assert (
        mean_absolute_error((backtest, actual) for _, _, actual, backtest, _ in rows)
        <= 0.9 * baseline_mae
    )

    perturbed_df = projection.forecast(with_2022_changed(panel_df, F.lit(True)))
    assert set(as_tuples(perturbed_df.drop("actual_2022", "forecast_2023"))) == {
        (*row[:2], row[3]) for row in rows
    }


@parametrize_queries("classify_income_group")
def test_predicts_known_income_group_for_every_reporting_country(result, folder):
    income_groups = {row[0]: row[3] for row in read_table_rows(folder, "countries")}
    reporting_countries = {
        row[0] for row in run_reference_sql(folder, "operators/long_panel")
    } & set(income_groups)
    rows = as_tuples(result)
    assert_same_rows(
        [row[:2] for row in rows],
        [(name, income_groups[name]) for name in reporting_countries],
    )
    assert {row[2] for row in rows} <= set(income_groups.values()) - {None}


def test_income_classifier_beats_majority_baseline_without_target_leakage(
    spark, sample_dir
):
    panel_df, countries_df = (
        read_table(spark, sample_dir, name) for name in ("panel_rows", "countries")
    )
    labelled_rows = [
        row
        for row in as_tuples(linear.predict_income_groups(panel_df, countries_df))
        if row[1] is not None
    ]
    ((_, majority_count),) = Counter(
        group for _, group, _ in labelled_rows
    ).most_common(1)
    assert sum(
        group == predicted for _, group, predicted in labelled_rows
    ) >= majority_count + 0.2 * len(labelled_rows)

    name, _, predicted = min(labelled_rows)
    is_target = F.col("country_name") == name
    perturbed_df = countries_df.withColumn(
        "income_group", F.when(is_target, "its own").otherwise(F.col("income_group"))
    )
    assert (
        linear.predict_income_groups(panel_df, perturbed_df)
        .where(is_target)
        .first()["predicted_group"]
        == predicted
    )


@pytest.mark.parametrize(
    "model",
    [
        clustering.cluster_profiles,
        linear.complete_headlines,
        projection.estimate_later_year,
    ],
)
def test_model_output_is_independent_of_input_partitioning(
    spark, awkward_dir, at_scale, model
):
    panel_df = read_table(spark, awkward_dir, "panel_rows")
    assert set(as_tuples(model(panel_df))) == set(
        as_tuples(model(panel_df.repartition(5)))
    )


def test_themes_group_indicators_by_topic(spark):
    topics = ["ferry passes", "seed grain", "clinic visits"]
    indicators = [
        (topic, f"{verb} for {topic}{qualifier} ")
        for topic in topics
        for verb in (
            "Pays",
            "Saved",
            "Borrowed",
            "Was refunded",
            "Owes",
            "Pawned",
            "Queued",
            "Haggled",
        )
        for qualifier in ("", ", female", ", young, rural")
    ]
    rows = [
        (indicator_id, name) for indicator_id, (_, name) in enumerate(indicators)
    ] + [(-1, ""), (-2, "Unheard")]
    theme_by_indicator = {
        row[0]: row[2:]
        for row in as_tuples(
            themes.indicator_themes(frame(spark, "wh_indicators", rows))
        )
    }

    topic_themes = {
        (topic, *theme_by_indicator[indicator_id])
        for indicator_id, (topic, _) in enumerate(indicators)
    }
    assert len(topic_themes) == len({theme_id for _, theme_id, _ in topic_themes}) == 3
    assert all(
        set(topic.split()) <= set(theme_name.split(" / "))
        for topic, _, theme_name in topic_themes
    )
    assert theme_by_indicator[-1] == theme_by_indicator[-2] == (None, None)


@pytest.mark.parametrize("topics", [100, 3_000])
def test_theme_count_matches_topic_count(spark, topics):
    verbs = ("Pays", "Saved", "Compared prices", "Owes")
    rows = enumerate(
        f"{verb} for kind{topic} ware{topic}"
        for topic in range(topics)
        for verb in verbs
    )
    indicators_df = frame(spark, "wh_indicators", rows)
    theme_rows = as_tuples(themes.indicator_themes(indicators_df))
    assert {theme_id for _, _, theme_id, _ in theme_rows} == set(range(topics))
    assert all(
        name == f"kind{indicator_id // 4} / ware{indicator_id // 4}"
        for indicator_id, _, _, name in theme_rows
    )
    assert_same_rows(themes.indicator_themes(indicators_df.repartition(3)), theme_rows)


def test_principal_index_is_invariant_to_feature_scale(spark):
    profiles = np.random.default_rng(0).random((30, 3)).cumsum(axis=1)
    unscaled_df, scaled_df = (
        linear.principal_index(panel_from_profiles(spark, profiles * [scale, 1, 1])[0])
        for scale in (1, 1e-6)
    )
    assert_same_rows(scaled_df, unscaled_df)


def test_income_classifier_trains_when_all_countries_share_one_fold(spark):
    names = (
        spark.range(99)
        .selectExpr("'Land ' || id AS country_name")
        .where(country_fold() == 0)
        .limit(3)
    )
    names = [name for (name,) in names.collect()]
    panel_df = frame(
        spark,
        "panel_rows",
        [(name, "Saves (%)", None, 10.0 * n) for n, name in enumerate(names)],
    )
    countries_df = frame(
        spark,
        "countries",
        [(name, None, None, group, 1) for name, group in zip(names, "aab")],
    )
    assert {
        row[2]
        for row in as_tuples(linear.predict_income_groups(panel_df, countries_df))
    } <= {"a", "b"}


def test_clustering_raises_on_non_convergence(spark):
    with pytest.raises(RuntimeError, match="did not settle"):
        clustering.cluster_profiles(
            panel_from_profiles(spark, 100 * np.random.default_rng(0).random((40, 2)))[
                0
            ],
            max_passes=1,
        )


def test_effects_iterations_use_bucketed_scans_and_drop_scratch_tables(
    spark, at_scale, monkeypatch
):
    monkeypatch.setattr(effects, "_MIN_LINKS_PER_BUCKET", 1)
    rows = [(f"Land {n % 4}", f"Series {n % 5} (%)", None, float(n)) for n in range(13)]
    with scratch_tables(spark) as count_remaining_tables, written_plans(
        monkeypatch
    ) as plans:
        effects.adjusted_levels(frame(spark, "panel_rows", rows))
        assert count_remaining_tables() <= 6
    iteration_plans = [plan for plan in plans if "curvature" in plan]
    assert len(iteration_plans) > 1 and all(
        plan.count("Bucketed: true") == plan.count(".bucketed_") >= 2
        for plan in iteration_plans
    )


@parametrize_queries("group_indicators_by_theme")
def test_themes_return_one_row_per_indicator(result, folder):
    rows = as_tuples(result)
    assert_same_rows(
        [row[:2] for row in rows], read_table_rows(folder, "wh_indicators")
    )
