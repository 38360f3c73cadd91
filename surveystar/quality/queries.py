"""Named data quality queries. Each takes a SparkSession and the directory containing the input tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from surveystar.quality import (
    countries,
    exports,
    labels,
    panel,
    profile,
    spelling,
    star,
)
from surveystar.sources.dataset import read_published_star, read_table
from surveystar.sources.lines import parse_lines
from surveystar.sources.warehouse import FileWarehouse


def export_load_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each export file's format and its row and column counts after loading."""
    return exports.build_load_report(read_table(spark, data_dir, "export_lines"))


def csv_header_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find CSV exports whose header no longer matches the declared schema."""
    return exports.detect_header_drift(read_table(spark, data_dir, "export_lines"))


def quarantine_csv_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate all CSV lines strictly and return the quarantine table."""
    warehouse = FileWarehouse.in_scratch(spark)
    exports.quarantine_invalid_lines(
        read_table(spark, data_dir, "export_lines"), warehouse
    )
    return warehouse.read(exports.QUARANTINED_LINES)


def footer_trim_loss_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find data rows that the five-row trim removes from exports with a short or missing footer."""
    return exports.find_footer_trim_losses(read_table(spark, data_dir, "export_lines"))


def layer_row_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile each CSV export's row counts from ingestion to the fact table."""
    return exports.reconcile_layers(read_table(spark, data_dir, "export_lines"))


def release_diff(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the series added, removed or changed in the CSV exports relative to the current panel."""
    incoming = parse_lines(read_table(spark, data_dir, "export_lines"), ["csv"])
    return exports.compare_releases(read_table(spark, data_dir, "panel_rows"), incoming)


def label_grain_collisions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find distinct labels that map to the same dimension members in the star schema."""
    return labels.find_grain_collisions(read_table(spark, data_dir, "panel_rows"))


def label_rule_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find labels that the rules parse incorrectly or fail to parse."""
    return labels.find_misparsed_labels(read_table(spark, data_dir, "panel_rows"))


def unknown_qualifiers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find label qualifiers that have no demographic rule yet."""
    return labels.find_unrecognised_qualifiers(
        read_table(spark, data_dir, "panel_rows")
    )


def question_spelling_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map each question wording to the canonical wording of its spelling cluster."""
    return spelling.cluster_spelling_variants(read_table(spark, data_dir, "panel_rows"))


def unlisted_country_names(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find reporting countries missing from the register and match misspelled names to their register entry."""
    register = read_table(spark, data_dir, "countries")
    return countries.find_unregistered_countries(
        read_table(spark, data_dir, "panel_rows"), register
    )


def series_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each series' country coverage by year and its number of empty rows."""
    return panel.profile_coverage(read_table(spark, data_dir, "panel_rows"))


def conflicting_series_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find series that a country reports more than once, with the spread of their values."""
    return panel.find_duplicate_series(read_table(spark, data_dir, "panel_rows"))


def subgroup_consistency_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find totals that fall outside the range of their two subgroups."""
    return panel.find_inconsistent_totals(read_table(spark, data_dir, "panel_rows"))


def robust_value_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find values that are outliers across countries for the same series and year."""
    return panel.find_outliers(read_table(spark, data_dir, "panel_rows"))


def required_column_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count nulls in the required columns of the raw panel and of the facts the staged rows would produce."""
    raw = read_table(spark, data_dir, "panel_rows")
    staged = read_table(spark, data_dir, "staged_rows")
    return star.check_required_columns(raw, staged)


def star_integrity_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count orphaned facts and unused members for each dimension of the published star schema."""
    return star.integrity_report(read_published_star(spark, data_dir))


def approx_dimension_sizes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the number of distinct labels, indicators and series per region."""
    register = read_table(spark, data_dir, "countries")
    return profile.estimate_cardinalities(
        read_table(spark, data_dir, "panel_rows"), register
    )


def approx_value_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the 10th, 50th and 90th percentiles for each series and year."""
    return profile.estimate_value_quantiles(read_table(spark, data_dir, "panel_rows"))


def approx_heavy_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find countries and labels that account for at least 0.5% of the panel's rows."""
    return profile.find_heavy_hitters(read_table(spark, data_dir, "panel_rows"))
