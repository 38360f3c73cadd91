"""Completion markers that let a job check whether its upstream job has finished."""

from __future__ import annotations

import json
from collections.abc import Mapping
from typing import Any

from pyspark.sql import SparkSession

from surveystar.storage import read_text, write_text


class IncompleteJobError(RuntimeError):
    """Raised when a job starts before its upstream job has completed."""


class JobMarkers:
    """One small JSON marker file per job in a shared directory. A completed job's marker holds its ``report``."""

    def __init__(self, spark: SparkSession, marker_dir: str) -> None:
        self._spark = spark
        self._folder = marker_dir

    def complete(self, job: str, report: Mapping[str, Any]) -> None:
        """Mark ``job`` as complete and store its report."""
        write_text(
            self._spark,
            self._path(job),
            json.dumps({"complete": True, "report": dict(report)}),
        )

    def clear(self, *jobs: str) -> None:
        """Invalidate the markers of ``jobs`` before their tables are modified."""
        for job in jobs:
            if self.is_complete(job):
                write_text(
                    self._spark, self._path(job), json.dumps({"complete": False})
                )

    def report(self, job: str) -> dict[str, Any] | None:
        """Return the report for ``job``, or ``None`` if the job isn't complete."""
        try:
            return json.loads(read_text(self._spark, self._path(job)) or "{}").get(
                "report"
            )
        except json.JSONDecodeError:
            # An interrupted write left a partial marker, so treat the job as incomplete.
            return None

    def is_complete(self, job: str) -> bool:
        """Return whether ``job`` has succeeded since its marker was last cleared."""
        return self.report(job) is not None

    def require(self, job: str) -> dict[str, Any]:
        """Return the report for ``job``, or raise :class:`IncompleteJobError` if the job isn't complete."""
        report = self.report(job)
        if report is None:
            raise IncompleteJobError(
                f"an earlier job has not completed: no {job!r} marker in {self._folder}"
            )
        return report

    def _path(self, job: str) -> str:
        return f"{self._folder}/{job}.json"


class PendingJobMarkers(JobMarkers):
    """Markers for an uncommitted release. Changes are buffered and invisible to other readers until :meth:`flush`."""

    def __init__(self, persisted_markers: JobMarkers) -> None:
        super().__init__(persisted_markers._spark, persisted_markers._folder)
        self._reports: dict[str, dict[str, Any] | None] = {}

    def complete(self, job: str, report: Mapping[str, Any]) -> None:
        self._reports[job] = dict(report)

    def clear(self, *jobs: str) -> None:
        self._reports.update(dict.fromkeys(jobs))

    def report(self, job: str) -> dict[str, Any] | None:
        return self._reports[job] if job in self._reports else super().report(job)

    def flush(self) -> None:
        """Write the buffered changes to storage."""
        super().clear(*self._reports)
        for job, report in self._reports.items():
            if report is not None:
                super().complete(job, report)
