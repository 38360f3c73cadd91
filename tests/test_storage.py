"""Test that scratch data is written to the shared checkpoint directory and each job cleans up only its own."""

from pathlib import Path
from urllib.parse import urlparse

import pytest

from surveystar import storage
from surveystar.operators.concurrency import run_concurrently
from surveystar.operators.lineage import materialize


def input_file_paths(df):
    return [Path(urlparse(uri).path) for uri in df.inputFiles()]


def test_scratch_data_is_written_to_checkpoint_dir(spark):
    checkpoint_dir = Path(
        urlparse(
            spark.conf.get("spark.checkpoint.dir", None)
            or spark.sparkContext.getCheckpointDir()
        ).path
    )
    assert all(
        path.is_relative_to(checkpoint_dir)
        for path in input_file_paths(materialize(spark.range(3)))
    )


def test_scratch_scope_cleans_up_only_its_own_data(spark):
    unscoped_df = materialize(spark.range(3))
    with storage.scratch_scope(spark):
        (scoped_paths,) = run_concurrently(
            spark, lambda: input_file_paths(materialize(spark.range(3)))
        )
        assert all(path.exists() for path in scoped_paths)
    assert scoped_paths and not any(path.exists() for path in scoped_paths)
    assert unscoped_df.count() == 3


def test_cluster_requires_checkpoint_dir(spark, monkeypatch):
    monkeypatch.setattr(storage, "_application_folders", {})
    monkeypatch.setattr(storage, "is_single_process", lambda _: False)
    monkeypatch.setattr(spark.sparkContext, "getCheckpointDir", lambda: None)
    monkeypatch.setattr(spark.conf, "get", lambda key, default: default)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        storage.scratch_path(spark, "rows")


def test_concurrent_job_failure_is_raised_after_all_jobs_finish(spark):
    results = []
    with pytest.raises(ZeroDivisionError):
        run_concurrently(
            spark, lambda: 1 / 0, lambda: results.append(spark.range(5).count())
        )
    assert results == [5]
