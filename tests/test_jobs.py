"""Test batch job outputs, reports, failures and restarts. All inputs are synthetic."""

from pathlib import Path

import pyarrow.parquet as pq
import pytest
from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException
from surveystar.plans.lifecycle import JOBS
from surveystar.quality.exports import (
    ACCEPTED_LINES,
    QUARANTINED_LINES,
    quarantine_invalid_lines,
)
from surveystar.schema import (
    MART,
)
from tests.awkward_tables import FOOTER, HEADER
from tests.helpers import (
    NAN,
    as_lines,
    assert_ids_match_members,
    assert_same_rows,
    frame,
)

EXPORT = [
    HEADER,
    'Land,"Saves: yes, female, rural (% of adults)",10,20',
    "Land,Saves: no (% of adults),..,30",
    "Land,Owes (local units),5,..",
    "Land,Never asked (%),..,..",
    "Land,,7,8",
    *FOOTER[:3] * 2,
]

# Expected mart rows for EXPORT: indicator, response, gender, geography, year, value and unit.
MART_ROWS = [
    ("Saves", "yes", "female", "rural", 2017, 10.0, "% of adults"),
    ("Saves", "yes", "female", "rural", 2022, 20.0, "% of adults"),
    ("Saves", "no ", None, None, 2017, None, "% of adults"),
    ("Saves", "no ", None, None, 2022, 30.0, "% of adults"),
    ("Owes ", "no response", None, None, 2017, 5.0, "local units"),
    ("Owes ", "no response", None, None, 2022, None, "local units"),
]

JOB_FAILURES = (PySparkException, Py4JJavaError)


def assert_mart_is_complete(warehouse):
    mart = warehouse.read(MART).toArrow()
    columns = [
        "indicator_name",
        "response_type_name",
        "gender",
        "geography",
        "year",
        "value",
        "measurement_description",
    ]
    assert_same_rows(mart.select(columns), MART_ROWS)
    assert_ids_match_members(mart)


def completed_jobs(warehouse):
    return [job for job in JOBS if warehouse.markers.is_complete(job)]


def file_mtimes(directory):
    return {path: path.stat().st_mtime_ns for path in Path(directory).rglob("*")}


def test_every_validated_line_is_accepted_or_quarantined(spark, warehouse):
    lines = [
        HEADER,
        "Land,A,1,..",
        "Land,A,7.5%,2",
        ",A,1,2",
        "Land,,1,2",
        "Footer",
        "",
        'Land,"B, c",NaN,',
    ]
    quarantine_invalid_lines(
        frame(spark, "export_lines", as_lines({"a.csv": lines})), warehouse
    )
    accepted = [(2, "Land", "A", 1.0, None), (8, "Land", "B, c", NAN, None)]
    quarantined = [
        (3, "bad_number"),
        (4, "no_country"),
        (5, "no_label"),
        (6, "cell_count"),
    ]
    assert_same_rows(warehouse.read(ACCEPTED_LINES).drop("file_name"), accepted)
    assert_same_rows(
        warehouse.read(QUARANTINED_LINES).select("line_no", "reason"), quarantined
    )
