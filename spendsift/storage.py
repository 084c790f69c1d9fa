"""Read and write small metadata files through the Hadoop file systems configured for Spark."""

from __future__ import annotations

import re
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from datetime import UTC, datetime
from itertools import count

from pyspark.sql import SparkSession


def hadoop_path(spark: SparkSession, location: str):
    """Return the Hadoop ``FileSystem`` and ``Path`` objects for ``location``."""
    path = spark._jvm.org.apache.hadoop.fs.Path(location)
    return path.getFileSystem(spark._jsc.hadoopConfiguration()), path


def literal(location: str) -> str:
    """Escape glob characters in ``location``, since Spark readers treat paths as glob patterns."""
    return re.sub(r"[\\*?\[\]{}]", r"\\\g<0>", location)


def resolve_task_path(spark: SparkSession, location: str) -> str:
    """Resolve ``location`` to an absolute path or ``scheme://host/path`` that tasks can open."""
    file_system, path = hadoop_path(spark, location)
    uri = file_system.makeQualified(path).toUri()
    root = (
        ""
        if uri.getScheme() == "file"
        else f"{uri.getScheme()}://{uri.getAuthority() or ''}"
    )
    return root + uri.getPath()


def exists(spark: SparkSession, location: str) -> bool:
    """Return whether a file or directory exists at ``location``."""
    file_system, path = hadoop_path(spark, location)
    return file_system.exists(path)


def allows_any_letter(spark: SparkSession, location: str) -> bool:
    """Return whether ``location`` supports non-ASCII file names.

    On a local file system, this depends on the JVM's locale.
    """
    is_local = hadoop_path(spark, location)[0].getScheme() == "file"
    return not is_local or spark._jvm.System.getProperty("sun.jnu.encoding") == "UTF-8"


def read_text(spark: SparkSession, location: str) -> str:
    """Read the contents of a small UTF-8 file."""
    file_system, path = hadoop_path(spark, location)
    stream = file_system.open(path)
    try:
        return bytes(stream.readAllBytes()).decode()
    finally:
        stream.close()


def write_text(spark: SparkSession, location: str, text: str) -> None:
    """Write a small UTF-8 file, overwriting any existing content."""
    file_system, path = hadoop_path(spark, location)
    stream = file_system.create(path, True)
    try:
        stream.write(text.encode())
    finally:
        stream.close()


def write_text_atomically(spark: SparkSession, location: str, text: str) -> None:
    """Create a small file atomically. Raise ``FileExistsError`` if it already exists."""
    temp_path = f"{location}.{uuid.uuid4().hex}.draft"
    write_text(spark, temp_path, text)
    file_system, path = hadoop_path(spark, location)
    if file_system.exists(path) or not file_system.rename(
        hadoop_path(spark, temp_path)[1], path
    ):
        raise FileExistsError(location)


@contextmanager
def new_version(spark: SparkSession, folder: str) -> Iterator[str]:
    """Yield a new path in ``folder`` and commit it as the latest version if the block succeeds.

    The highest-numbered ``version-N`` file points to that path. Nothing is deleted, so the previous
    version remains current if a write fails.
    """
    run_name = f"run-{datetime.now(UTC):%Y%m%dT%H%M%S}-{uuid.uuid4().hex[:12]}"
    yield f"{folder}/{run_name}"
    write_text_atomically(
        spark, _version_file(folder, _count_versions(spark, folder) + 1), run_name
    )


def get_latest_version_path(spark: SparkSession, folder: str) -> str:
    """Return the path most recently committed to ``folder`` by ``new_version``."""
    if not (version := _count_versions(spark, folder)):
        raise FileNotFoundError(f"Nothing has been saved to {folder}.")
    return f"{folder}/{read_text(spark, _version_file(folder, version))}"


def _count_versions(spark: SparkSession, folder: str) -> int:
    return next(n for n in count() if not exists(spark, _version_file(folder, n + 1)))


def _version_file(folder: str, version: int) -> str:
    return f"{folder}/version-{version}"
