"""Command-line interface with subcommands for each job, the full pipeline and the named queries.

Jobs print their report as a single line of JSON. Any failure exits with a non-zero status.
"""

from __future__ import annotations

import json
import logging
import os
from argparse import ArgumentParser, Namespace
from collections.abc import Callable, Sequence
from dataclasses import replace
from typing import Any

from pyspark.sql import DataFrame, SparkSession

from surveystar.catalog import get_all_queries
from surveystar.functions.labels import DEFAULT_RULES, NORMALISED_RULES
from surveystar.operators.cleaning import FOOTER_ROWS
from surveystar.plans.incremental import replace_year
from surveystar.plans.ingest import ingest, ingest_by_content
from surveystar.plans.lifecycle import INGEST, Report
from surveystar.plans.mart import publish_mart
from surveystar.plans.repair import repair
from surveystar.plans.run import roll_back, run_all
from surveystar.plans.transform import StarOptions, transform
from surveystar.revisions.merge import RevisedPanel
from surveystar.schema import DEFAULT_YEARS, STAGING
from surveystar.session import build_session
from surveystar.sources.dataset import SCHEMAS, read_table, table_path
from surveystar.sources.delivery import Delivery
from surveystar.sources.jdbc import Database, JdbcWarehouse
from surveystar.sources.warehouse import CatalogWarehouse, FileWarehouse, Warehouse
from surveystar.streaming import monitoring, staging, star
from surveystar.streaming.batches import read_parquet_stream

# Read credentials from environment variables to keep them out of the process list.
USER_VARIABLE = "SURVEYSTAR_JDBC_USER"
PASSWORD_VARIABLE = "SURVEYSTAR_JDBC_PASSWORD"

# Streaming job name -> (start function, streaming source table, static lookup tables).
_STREAMS = {
    "staging": (staging.stage_lines, "export_lines", ()),
    "latest-values": (staging.track_latest_values, "panel_revisions", ()),
    "star": (star.load_star, "panel_revisions", ()),
    "daily-counts": (monitoring.count_daily, "panel_revisions", ("countries",)),
    "sittings": (monitoring.track_sittings, "panel_revisions", ()),
    "jump-alerts": (monitoring.alert_on_jumps, "panel_revisions", ("panel_rows",)),
}


def main(argv: Sequence[str] | None = None) -> None:
    """Run the command in ``argv``, which defaults to the process's command-line arguments."""
    options = _build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(name)s: %(message)s")
    logging.getLogger(__package__).setLevel(logging.INFO)
    report = options.run(build_session(f"surveystar {options.command}"), options)
    if report is not None:
        print(json.dumps(report))


def _ingest(spark: SparkSession, options: Namespace) -> Report:
    """Read a delivery and overwrite the staging table."""
    delivery = _load_delivery(spark, options)
    warehouse = _warehouse(spark, options)
    if options.by_content:
        return ingest_by_content(delivery, warehouse)
    return ingest(
        delivery,
        warehouse,
        keep=options.keep,
        footer_rows=options.footer_rows,
        sort=options.sort,
    )


def _transform(spark: SparkSession, options: Namespace) -> Report:
    """Rebuild the star schema from the staging table."""
    return transform(_warehouse(spark, options), options=_build_star_options(options))


def _mart(spark: SparkSession, options: Namespace) -> Report:
    """Rebuild the mart from the star schema."""
    return publish_mart(_warehouse(spark, options))


def _run(spark: SparkSession, options: Namespace) -> dict[str, Report]:
    """Run ingest, transform and mart in order."""
    return run_all(
        _load_delivery(spark, options),
        _warehouse(spark, options),
        _build_star_options(options),
        resume=options.resume,
        keep=options.keep,
        footer_rows=options.footer_rows,
    )


def _replace_year(spark: SparkSession, options: Namespace) -> Report:
    """Load one year from the staging table into the star schema, leaving other years unchanged."""
    warehouse = _warehouse(spark, options)
    warehouse.markers.require(INGEST)
    return replace_year(
        warehouse,
        warehouse.snapshot(STAGING),
        options.year,
        _build_star_options(options),
    )


def _roll_back(spark: SparkSession, options: Namespace) -> None:
    """Roll back the last run or repair by restoring the previous star schema and mart."""
    roll_back(_warehouse(spark, options))


def _repair(spark: SparkSession, options: Namespace) -> Report:
    """Merge duplicate dimension members, quarantine orphaned facts, drop unused members and republish the mart."""
    return repair(_warehouse(spark, options))


def _merge(spark: SparkSession, options: Namespace) -> None:
    """Merge the revision feed into the stored panel, initializing it from the input panel on first use."""
    panel = RevisedPanel(_warehouse(spark, options))
    if not panel.exists():
        panel.create(read_table(spark, options.data, "panel_rows"))
    panel.apply(read_table(spark, options.data, "panel_revisions"))


def _stream(spark: SparkSession, options: Namespace) -> None:
    """Start or resume a streaming job."""
    start_query, source_table, lookup_tables = _STREAMS[options.job]
    stream_df = read_parquet_stream(
        spark, table_path(options.data, source_table), SCHEMAS[source_table]
    )
    lookup_dfs = [read_table(spark, options.data, name) for name in lookup_tables]
    start_query(
        stream_df, *lookup_dfs, _warehouse(spark, options), options.every
    ).awaitTermination()


def _query(spark: SparkSession, options: Namespace) -> None:
    """Run a named query, and write its result or show its first rows."""
    result: DataFrame = get_all_queries()[options.name](spark, options.data)
    if options.output:
        result.write.parquet(options.output)
    else:
        result.show(truncate=60)


def _load_delivery(spark: SparkSession, options: Namespace) -> Delivery:
    if options.line_table:
        lines = spark.read.schema(SCHEMAS["export_lines"]).parquet(options.input)
        return Delivery.from_lines(lines, options.format, options.years)
    return Delivery.from_path(
        spark,
        options.input,
        options.format,
        options.years,
        check_header=options.check_header,
    )


def _warehouse(spark: SparkSession, options: Namespace) -> Warehouse:
    table_names = dict(options.store_as)
    if options.jdbc_url or options.postgres:
        credentials = os.environ.get(USER_VARIABLE), os.environ.get(PASSWORD_VARIABLE)
        if options.postgres:
            host, port, db_name = options.postgres
            database = Database.postgres(host, int(port), db_name, *credentials)
        else:
            database = Database(options.jdbc_url, options.jdbc_class, *credentials)
        database = replace(database, max_connections=options.jdbc_connections)
        return JdbcWarehouse(spark, database, options.warehouse, table_names)
    if options.catalog_prefix is not None:
        return CatalogWarehouse(
            spark, options.warehouse, options.catalog_prefix, table_names
        )
    return FileWarehouse(spark, options.warehouse, table_names)


def _build_star_options(options: Namespace) -> StarOptions:
    rules = NORMALISED_RULES if options.tidy_labels else DEFAULT_RULES
    return StarOptions(
        rules, stable_ids=options.stable_ids, drop_missing=options.drop_missing
    )


def _build_parser() -> ArgumentParser:
    parser = ArgumentParser(
        prog="surveystar",
        description="Load survey exports into a star schema and a mart.",
    )
    subparsers = parser.add_subparsers(dest="command", required=True)

    def add_command(
        name: str,
        handler: Callable[..., Any],
        *option_groups: Callable[[ArgumentParser], None],
    ) -> ArgumentParser:
        subparser = subparsers.add_parser(
            name, help=handler.__doc__, description=handler.__doc__
        )
        subparser.set_defaults(run=handler)
        for add_options in option_groups:
            add_options(subparser)
        return subparser

    ingest_command = add_command(
        "ingest", _ingest, _add_delivery_options, _add_warehouse_options
    )
    ingest_command.add_argument(
        "--by-content",
        action="store_true",
        help="trim nothing, keep the country and reject rows without a name",
    )
    ingest_command.add_argument(
        "--sort", action="store_true", help="write the trimmed rows in label order"
    )
    add_command("transform", _transform, _add_star_options, _add_warehouse_options)
    add_command("mart", _mart, _add_warehouse_options)

    run_command = add_command(
        "run", _run, _add_delivery_options, _add_star_options, _add_warehouse_options
    )
    run_command.add_argument(
        "--resume", action="store_true", help="skip the jobs that have completed"
    )

    year_command = add_command(
        "replace-year", _replace_year, _add_star_options, _add_warehouse_options
    )
    year_command.add_argument("year", type=int)
    add_command("roll-back", _roll_back, _add_warehouse_options)
    add_command("repair", _repair, _add_warehouse_options)
    add_command("merge", _merge, _add_data_option, _add_warehouse_options)

    stream_command = add_command(
        "stream", _stream, _add_data_option, _add_warehouse_options
    )
    stream_command.add_argument("job", choices=_STREAMS)
    stream_command.add_argument(
        "--every", help="keep running at this interval, such as '1 minute'"
    )

    query_command = add_command("query", _query, _add_data_option)
    query_command.add_argument(
        "name", choices=get_all_queries(), metavar="name", help="one of: %(choices)s"
    )
    query_command.add_argument(
        "--output", help="a new folder for the result, as Parquet"
    )
    return parser


def _add_delivery_options(parser: ArgumentParser) -> None:
    group = parser.add_argument_group("delivery")
    group.add_argument("--input", required=True, help="a file, folder or glob")
    group.add_argument(
        "--format", choices=["csv", "json", "parquet"], help="default: by extension"
    )
    group.add_argument(
        "--line-table",
        action="store_true",
        help="the input is a Parquet table of text lines",
    )
    group.add_argument(
        "--years",
        type=int,
        nargs="+",
        default=DEFAULT_YEARS,
        help="the year columns, in file order",
    )
    group.add_argument(
        "--check-header",
        action="store_true",
        help="fail if a CSV file has other headings",
    )
    group.add_argument(
        "--footer-rows",
        type=int,
        default=FOOTER_ROWS,
        help="rows to trim from each export",
    )
    group.add_argument(
        "--keep",
        nargs="+",
        default=(),
        choices=["country_name", "file_name", "file_format"],
        help="also stage these",
    )


def _add_star_options(parser: ArgumentParser) -> None:
    group = parser.add_argument_group("star")
    group.add_argument(
        "--tidy-labels",
        action="store_true",
        help="trim names and take qualifiers out of indicators",
    )
    group.add_argument(
        "--stable-ids",
        action="store_true",
        help="number members and facts reproducibly",
    )
    group.add_argument(
        "--drop-missing", action="store_true", help="leave out facts without a value"
    )


def _add_data_option(parser: ArgumentParser) -> None:
    parser.add_argument("--data", required=True, help="the folder of the input tables")


def _add_warehouse_options(parser: ArgumentParser) -> None:
    group = parser.add_argument_group("warehouse")
    group.add_argument(
        "--warehouse",
        required=True,
        help="shared folder for markers and, by default, the tables",
    )
    group.add_argument(
        "--store-as",
        nargs=2,
        action="append",
        default=[],
        metavar=("TABLE", "NAME"),
        help="give a table another name",
    )
    backend = group.add_mutually_exclusive_group()
    backend.add_argument(
        "--catalog-prefix",
        help="keep the tables in Spark's catalog, in namespaces with this prefix",
    )
    backend.add_argument(
        "--jdbc-url",
        help=f"keep them in this database; see ${USER_VARIABLE}, ${PASSWORD_VARIABLE}",
    )
    backend.add_argument(
        "--postgres",
        nargs=3,
        metavar=("HOST", "PORT", "NAME"),
        help="the same for PostgreSQL",
    )
    group.add_argument("--jdbc-class", help="the database's JDBC class")
    group.add_argument(
        "--jdbc-connections",
        type=int,
        default=Database.max_connections,
        help="at most, per table",
    )
