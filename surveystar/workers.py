"""Distribute this package to the executors so that Python workers can import it without installing it."""

from __future__ import annotations

import io
import threading
import zipfile
from collections.abc import Iterator
from importlib import resources
from importlib.resources.abc import Traversable

from pyspark.sql import SparkSession

from surveystar.storage import application_path, qualify_path, write_bytes

_shipped_applications: set[str] = set()
_lock = threading.Lock()


def ship_package(spark: SparkSession) -> None:
    """Send the package's sources to the executors, once per application. Call it before running Python there."""
    context = spark.sparkContext
    with _lock:
        if context.applicationId in _shipped_applications:
            return
        buffer = io.BytesIO()
        with zipfile.ZipFile(buffer, "w", zipfile.ZIP_DEFLATED) as archive:
            for name, source in _iter_source_files(
                resources.files(__package__), __package__
            ):
                archive.writestr(name, source)
        path = f"{application_path(spark, 'sources')}.zip"
        write_bytes(spark, path, buffer.getvalue())
        context.addPyFile(qualify_path(spark, path))
        _shipped_applications.add(context.applicationId)


def _iter_source_files(
    directory: Traversable, prefix: str
) -> Iterator[tuple[str, bytes]]:
    for entry in directory.iterdir():
        if entry.is_dir():
            yield from _iter_source_files(entry, f"{prefix}/{entry.name}")
        elif entry.name.endswith(".py"):
            yield f"{prefix}/{entry.name}", entry.read_bytes()
