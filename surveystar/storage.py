"""Helpers for small files and scratch directories on shared cluster storage."""

from __future__ import annotations

import tempfile
import threading
import uuid
from collections.abc import Iterator
from contextlib import closing, contextmanager
from contextvars import ContextVar

from py4j.java_gateway import JavaObject
from pyspark.sql import SparkSession

from surveystar.session import is_single_process

_application_folders: dict[str, str] = {}
_application_folders_lock = threading.Lock()
_scope_folder: ContextVar[str | None] = ContextVar("scope_folder", default=None)


def _resolve_hadoop_path(
    spark: SparkSession, path: str
) -> tuple[JavaObject, JavaObject]:
    """Return the Hadoop ``FileSystem`` and ``Path`` for ``path``."""
    hadoop_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def is_folder(spark: SparkSession, path: str) -> bool:
    """Return whether ``path`` exists and is a directory."""
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    return fs.isDirectory(hadoop_path)


def is_file(spark: SparkSession, path: str) -> bool:
    """Return whether ``path`` exists and is a file."""
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    return fs.isFile(hadoop_path)


def glob_file_names(spark: SparkSession, folder: str, pattern: str) -> list[str]:
    """Recursively list the names of the files under ``folder`` that match the glob ``pattern``."""
    fs, _ = _resolve_hadoop_path(spark, folder)
    file_names = []
    while fs.globStatus(_resolve_hadoop_path(spark, f"{folder}/*")[1]):
        statuses = (
            fs.globStatus(_resolve_hadoop_path(spark, f"{folder}/{pattern}")[1]) or []
        )
        file_names += [
            status.getPath().getName() for status in statuses if status.isFile()
        ]
        folder += "/*"
    return file_names


def read_text(spark: SparkSession, path: str) -> str | None:
    """Read a small text file, or return ``None`` if it doesn't exist."""
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    if not fs.exists(hadoop_path):
        return None
    with closing(fs.open(hadoop_path)) as stream:
        return bytes(stream.readAllBytes()).decode()


def write_text(spark: SparkSession, path: str, text: str) -> None:
    """Write a small text file, creating its parent directory if needed."""
    write_bytes(spark, path, text.encode())


def write_bytes(spark: SparkSession, path: str, content: bytes) -> None:
    """Write a small file, creating its parent directory if needed."""
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    with closing(fs.create(hadoop_path, True)) as stream:
        stream.write(bytearray(content))


def qualify_path(spark: SparkSession, path: str) -> str:
    """Qualify ``path`` with the scheme and host of the file system that Spark resolves it to."""
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    return fs.makeQualified(hadoop_path).toUri().toString()


def scratch_path(spark: SparkSession, purpose: str) -> str:
    """An unused path under ``spark.checkpoint.dir``.

    What is written there lasts until the enclosing :func:`scratch_scope` ends, or else until
    the application does.
    """
    return f"{_scope_folder.get() or _application_folder(spark)}/{purpose}-{uuid.uuid4().hex}"


def application_path(spark: SparkSession, purpose: str) -> str:
    """An unused path under ``spark.checkpoint.dir`` that outlasts every :func:`scratch_scope`."""
    return f"{_application_folder(spark)}/{purpose}-{uuid.uuid4().hex}"


class ScratchFolder:
    """A new :func:`scratch_path` directory that the caller can delete early."""

    def __init__(self, spark: SparkSession, purpose: str) -> None:
        self._spark = spark
        self._path = scratch_path(spark, purpose)

    @property
    def path(self) -> str:
        """The path of the scratch directory."""
        return self._path

    def free(self) -> None:
        """Delete the directory and its contents."""
        fs, hadoop_path = _resolve_hadoop_path(self._spark, self._path)
        fs.delete(hadoop_path, True)


@contextmanager
def scratch_scope(spark: SparkSession) -> Iterator[None]:
    """Delete a block's scratch data on exit, so that it doesn't accumulate in long-running jobs."""
    folder = ScratchFolder(spark, "scope")
    token = _scope_folder.set(folder.path)
    try:
        yield
    finally:
        _scope_folder.reset(token)
        folder.free()


def _application_folder(spark: SparkSession) -> str:
    """Get or create this application's scratch directory, which is deleted when the application exits."""
    app_id = spark.sparkContext.applicationId
    with _application_folders_lock:
        if app_id not in _application_folders:
            folder = (
                f"{_checkpoint_dir(spark).rstrip('/')}/surveystar-{uuid.uuid4().hex}"
            )
            fs, hadoop_path = _resolve_hadoop_path(spark, folder)
            fs.mkdirs(hadoop_path)
            fs.deleteOnExit(hadoop_path)
            _application_folders[app_id] = folder
        return _application_folders[app_id]


def _checkpoint_dir(spark: SparkSession) -> str:
    configured_dir = (
        spark.conf.get("spark.checkpoint.dir", None)
        or spark.sparkContext.getCheckpointDir()
    )
    if configured_dir:
        return configured_dir
    if not is_single_process(spark):
        raise RuntimeError(
            "set spark.checkpoint.dir to a folder that all executors share"
        )
    return tempfile.gettempdir()
