"""Helpers for building test inputs, querying DuckDB, and comparing rows regardless of order."""

import math
from collections import Counter
from contextlib import contextmanager, suppress
from datetime import datetime
from itertools import product
from pathlib import Path
from urllib.parse import urlparse

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from py4j.protocol import Py4JJavaError
from pyspark.sql import DataFrame, DataFrameWriter
from pyspark.sql import functions as F

from surveystar.operators.skew import MIN_HOT_ROWS_SETTING
from surveystar.schema import DIMENSIONS
from surveystar.sources.dataset import SCHEMAS
from surveystar.storage import scratch_path, scratch_scope

NAN, INF = math.nan, math.inf

HISTORY_YEARS = range(2011, 2023)
TABLES = {
    **SCHEMAS,
    "panel_history": "country_name string, series_name string, "
    + ", ".join(f"y{y} double" for y in HISTORY_YEARS),
}

POPULATED_DATASETS = ("sample", "awkward", "skewed")

# Exercise large-table code paths on small inputs: disable automatic broadcast joins and split hot keys.
AT_SCALE_SETTINGS = {
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.coalescePartitions.enabled": "false",
    MIN_HOT_ROWS_SETTING: "8",
}

_ARROW_TYPES = {
    "string": pa.string(),
    "double": pa.float64(),
    "int": pa.int32(),
    "bigint": pa.int64(),
    "timestamp_ntz": pa.timestamp("us"),
}


def parametrize_queries(*names, tables=POPULATED_DATASETS):
    """Parametrize a test by query name and dataset, for use with the ``result`` and ``folder`` fixtures."""
    return pytest.mark.parametrize(("name", "tables"), list(product(names, tables)))


def arrow_table(schema, rows):
    """Build an Arrow table from ``rows``. ``schema`` is a flat DDL string or an input table name."""
    fields = [field.split() for field in TABLES.get(schema, schema).split(",")]
    return pa.table(
        {
            name: pa.array([row[i] for row in rows], _ARROW_TYPES[data_type])
            for i, (name, data_type) in enumerate(fields)
        }
    )


def frame(spark, schema, rows):
    return spark.createDataFrame(arrow_table(schema, list(rows)))


def write_tables(output_dir, files=1, **rows):
    """Write each input table to ``output_dir`` as ``files`` Parquet files. Tables not in ``rows`` are empty."""
    for name in TABLES:
        path = Path(output_dir, f"{name}.parquet")
        for number in range(files):
            part_path = path if files == 1 else path / f"part-{number}.parquet"
            part_path.parent.mkdir(parents=True, exist_ok=True)
            pq.write_table(
                arrow_table(name, rows.get(name, [])[number::files]), part_path
            )
    return str(output_dir)


def read_table_rows(data_dir, name):
    """Read an input table as tuples without using Spark."""
    return as_tuples(pq.read_table(Path(data_dir, f"{name}.parquet")))


def write_files(output_dir, files):
    """Write ``{file name: lines}`` to ``output_dir`` as text files."""
    Path(output_dir).mkdir(exist_ok=True)
    for name, lines in files.items():
        Path(output_dir, name).write_text("\n".join([*lines, ""]), "utf-8")
    return str(output_dir)


def revision(number, time, label="Saves (%)", kind="upsert"):
    """Build a revision row whose ``published_at`` equals its ``revised_at``."""
    return (
        number,
        "Land",
        label,
        1.0,
        2.0,
        kind,
        datetime.fromisoformat(time),
        datetime.fromisoformat(time),
    )


def as_lines(files):
    """Convert ``{file name: lines}`` to ``(file name, line number, text)`` rows."""
    return [
        (name, number, text)
        for name, lines in files.items()
        for number, text in enumerate(lines, 1)
    ]


def simulate_interrupt(*_):
    """Raise ``InterruptedError`` to simulate the process stopping at a patched step."""
    raise InterruptedError


def query_duckdb(data_dir, sql):
    """Run ``sql`` against the input tables in DuckDB and return an Arrow table."""
    with duckdb.connect() as connection:
        for name in TABLES:
            path = Path(data_dir, f"{name}.parquet")
            connection.execute(
                f"CREATE VIEW {name} AS FROM '{path / '*.parquet' if path.is_dir() else path}'"
            )
        return pa.table(connection.sql(sql))


def collect_as_arrow(result):
    """Collect a DataFrame as an Arrow table. Return any other input unchanged."""
    return result.toArrow() if isinstance(result, DataFrame) else result


def as_tuples(result):
    """Convert a DataFrame, an Arrow table or an iterable of rows to a list of tuples."""
    result = collect_as_arrow(result)
    if isinstance(result, pa.Table):
        return list(zip(*(column.to_pylist() for column in result.columns)))
    return [tuple(row) for row in result]


def assert_same_rows(actual, expected):
    """Assert that rows match as multisets. NaN equals NaN but not null, and doubles are compared with a tolerance."""
    actual, expected = (
        sorted(as_tuples(side), key=_sort_key) for side in (actual, expected)
    )
    for actual_row, expected_row in zip(actual, expected):
        assert len(actual_row) == len(expected_row) and all(
            map(_same_value, actual_row, expected_row)
        ), f"{actual_row} != {expected_row}"
    assert len(actual) == len(expected)


def assert_matches_sql(result, data_dir, sql):
    """Assert that the column names, types and rows match the DuckDB result."""
    actual = collect_as_arrow(result)
    expected = query_duckdb(data_dir, sql)
    assert [(f.name, f.type) for f in actual.schema] == [
        (f.name, f.type) for f in expected.schema
    ]
    assert_same_rows(actual, expected)


def assert_facts_match_sql(result, data_dir, sql):
    """Assert that the facts match the DuckDB result apart from their ids, and that the ids are consistent."""
    actual = collect_as_arrow(result)
    expected = query_duckdb(data_dir, sql)
    assert_same_rows(actual.select(expected.column_names), expected)
    if "fact_id" in actual.column_names:
        assert len(set(actual["fact_id"].to_pylist()) - {None}) == len(actual)
    assert_ids_match_members(
        actual.filter(actual["is_new"]) if "is_new" in actual.column_names else actual
    )


def assert_ids_match_members(facts):
    """Assert that dimension ids in a denormalized Arrow fact table are non-null and map one-to-one to members."""
    for dimension in DIMENSIONS:
        if {dimension.id_column, *dimension.attributes} <= set(facts.column_names):
            pairs = set(
                as_tuples(facts.select([dimension.id_column, *dimension.attributes]))
            )
            assert (
                len(pairs)
                == len({pair[0] for pair in pairs} - {None})
                == len({pair[1:] for pair in pairs})
            )


def largest_task_share(df):
    """Return the fraction of a DataFrame's rows in its largest partition."""
    partition_sizes = Counter(
        df.withColumn("task", F.spark_partition_id()).toArrow()["task"].to_pylist()
    )
    return max(partition_sizes.values()) / partition_sizes.total()


def executed_plan(df):
    """Execute ``df`` and return its final physical plan after adaptive query execution."""
    df.collect()
    return (
        df._jdf.queryExecution()
        .executedPlan()
        .toString()
        .split("== Initial Plan ==")[0]
    )


@contextmanager
def stages_run(spark):
    """Yield a list that is populated on exit with the last attempt of each stage run in the block."""
    context, stages = spark.sparkContext._jsc.sc(), []

    def run_marker_stage():
        spark.range(1).collect()
        context.listenerBus().waitUntilEmpty()
        return context.statusStore().jobsList(None).head().stageIds().head()

    first_stage_id = run_marker_stage() + 1
    yield stages
    for stage_id in range(first_stage_id, run_marker_stage()):
        # A stage that was planned but never submitted has no record.
        with suppress(Py4JJavaError):
            stages.append(context.statusStore().lastStageAttempt(stage_id))


@contextmanager
def written_plans(monkeypatch):
    """Yield a list that captures the physical plan of each DataFrame written in the block."""
    plans = []

    def with_plan_capture(write):
        def wrapper(writer, *args, **kwargs):
            plans.append(writer._df._jdf.queryExecution().executedPlan().toString())
            return write(writer, *args, **kwargs)

        return wrapper

    with monkeypatch.context() as patch:
        for name in ("parquet", "save", "saveAsTable"):
            patch.setattr(
                DataFrameWriter, name, with_plan_capture(getattr(DataFrameWriter, name))
            )
        yield plans


@contextmanager
def scratch_tables(spark):
    """Open a scratch scope and yield a function that returns its current table count."""
    with scratch_scope(spark):
        scratch_dir = Path(urlparse(scratch_path(spark, "probe")).path).parent
        yield lambda: len(list(scratch_dir.rglob("_SUCCESS")))


@contextmanager
def settings(spark, values):
    original_values = {key: spark.conf.get(key, None) for key in values}
    for key, value in values.items():
        spark.conf.set(key, value)
    try:
        yield
    finally:
        for key, value in original_values.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)


def _sort_key(row):
    # Sort by non-float columns first so that rounding errors in computed columns can't reorder the rows.
    exact_values = [
        repr(value) if not isinstance(value, float) else "" for value in row
    ]
    doubles = [
        (math.isnan(value), 0 if math.isnan(value) else value)
        for value in row
        if isinstance(value, float)
    ]
    return exact_values, doubles


def _same_value(found, wanted):
    if isinstance(found, float) and isinstance(wanted, float):
        return math.isclose(found, wanted, rel_tol=1e-9, abs_tol=1e-9) or (
            math.isnan(found) and math.isnan(wanted)
        )
    return found == wanted
