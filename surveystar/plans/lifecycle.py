"""Shared lifecycle of the three batch jobs: execution order and completion markers."""

from __future__ import annotations

import logging
from collections.abc import Iterator
from contextlib import contextmanager
from typing import Any

from surveystar.sources.warehouse import Warehouse
from surveystar.storage import scratch_scope

log = logging.getLogger(__name__)

INGEST, TRANSFORM, PUBLISH_MART = JOBS = ("ingest", "transform", "mart")

# Release names for the staging tables and for the star schema with its mart.
STAGING_RELEASE, STAR_RELEASE = "staging", "star"

Report = dict[str, Any]


@contextmanager
def running(
    job: str, warehouse: Warehouse, after: str | None = None
) -> Iterator[Report]:
    """Run a block as ``job``, yielding a report to populate. The upstream job ``after`` must have completed.

    The completion markers of this job and all downstream jobs are cleared first, in reverse order, because
    their tables are about to become stale. This job's marker is only written if the block succeeds.
    """
    if after:
        warehouse.markers.require(after)
    warehouse.markers.clear(*reversed(JOBS[JOBS.index(job) :]))
    report: Report = {}
    with scratch_scope(warehouse.spark):
        yield report
    warehouse.markers.complete(job, report)
    log.info("%s completed: %s", job, report)
