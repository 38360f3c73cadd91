"""Test the CLI in the shared test Spark session. All inputs are synthetic."""

import json

import pytest

from surveystar.cli import main
from surveystar.revisions.merge import RevisedPanel
from surveystar.schema import MART, Table
from surveystar.sources.markers import IncompleteJobError
from surveystar.statements import load_statement
from surveystar.streaming.monitoring import DAILY_COUNTS
from tests.awkward_tables import FOOTER, HEADER
from tests.helpers import assert_matches_sql, assert_same_rows, write_files


@pytest.fixture
def export(tmp_path):
    return (
        write_files(
            tmp_path, {"export.csv": [HEADER, "Land,Saves: yes (%),1,2", *FOOTER]}
        )
        + "/export.csv"
    )


@pytest.fixture
def run(warehouse, capsys):
    """Provide a function that runs a CLI command against the test warehouse and returns its parsed JSON report."""

    def run_command(*args):
        main([*args, "--warehouse", warehouse.root])
        return json.loads(capsys.readouterr().out or "null")

    return run_command


def test_each_job_runs_as_separate_command(run, export, warehouse):
    with pytest.raises(IncompleteJobError):
        run("mart")
    assert run("ingest", "--input", export)["rows_loaded"] == 6
    assert run("transform", "--stable-ids") == {"rows_rejected": 0, "facts": 2}
    assert run("replace-year", "2022")["first_fact_id"] == 3
    assert run("mart") == {"rows": 2}
    assert_same_rows(
        warehouse.read(MART).select("fact_id", "year", "value"),
        [(1, 2017, 1.0), (3, 2022, 2.0)],
    )


def test_merge_and_stream_commands_match_reference_sql(run, awkward_dir, warehouse):
    run("merge", "--data", awkward_dir)
    merged_df = RevisedPanel(warehouse).read().drop("revised_at")
    assert_matches_sql(
        merged_df, awkward_dir, load_statement("revisions/merge_revisions_into_panel")
    )

    run("stream", "daily-counts", "--data", awkward_dir)
    counts_df = warehouse.read(DAILY_COUNTS).drop("month")
    assert_matches_sql(
        counts_df, awkward_dir, load_statement("streaming/stream_daily_revision_counts")
    )


def test_query_command_writes_to_new_directory(spark, awkward_dir, tmp_path):
    main(
        [
            "query",
            "series_coverage",
            "--data",
            awkward_dir,
            "--output",
            f"{tmp_path}/result",
        ]
    )
    assert_matches_sql(
        spark.read.parquet(f"{tmp_path}/result"),
        awkward_dir,
        load_statement("quality/series_coverage"),
    )
