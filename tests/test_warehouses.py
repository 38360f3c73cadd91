"""Test that the Parquet, Spark catalog and database warehouse backends behave consistently."""

from dataclasses import replace

import pytest
from pyspark.sql import functions as F

from surveystar.schema import Table
from surveystar.sources.markers import IncompleteJobError, JobMarkers
from surveystar.sources.partitions import overwrite_partitions_once
from tests.helpers import assert_same_rows, frame

READINGS = Table("trial", "readings", partitioned_by="part")
COLUMNS = "name string, value double, part int"


def read_stored_rows(warehouse):
    return warehouse.read(READINGS).select("name", "value", "part")


@pytest.mark.parametrize("name", ["../up", "two words", 'quo"te', "a.b.c", ""])
def test_rejects_invalid_table_names(name):
    with pytest.raises(ValueError, match="plain identifier"):
        READINGS.renamed(name)


def test_journaled_partition_overwrite_is_idempotent(spark, warehouse):
    warehouse.overwrite(
        READINGS, frame(spark, COLUMNS, [("a", 1.0, 1), ("b", 2.0, 2), ("c", 3.0, 3)])
    )

    def increment_first_partition_and_clear_second():
        return {1, 2}, warehouse.read(READINGS).where("part = 1").withColumn(
            "value", F.col("value") + 1
        )

    for change_id in (0, 0, 1):
        overwrite_partitions_once(
            warehouse, READINGS, change_id, increment_first_partition_and_clear_second
        )
    assert_same_rows(read_stored_rows(warehouse), [("a", 3.0, 1), ("c", 3.0, 3)])


def test_job_is_incomplete_when_marker_is_truncated_or_cleared(spark, tmp_path):
    markers = JobMarkers(spark, str(tmp_path))
    markers.complete("first", {"rows": 3})
    (tmp_path / "second.json").write_text('{"complete": true, "rep')
    assert markers.require("first") == {"rows": 3}
    assert not markers.is_complete("second")

    markers.clear("first", "never ran")
    with pytest.raises(IncompleteJobError):
        markers.require("first")
