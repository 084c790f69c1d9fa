"""List and read statement files in folders, in parallel on the executors.

Spark's built-in file sources skip empty files and names that start with ``_`` or ``.``, treat
brackets as glob patterns and hold the whole listing on the driver. A load report must account for
every file, so tasks use Arrow's file systems instead: mounted paths, S3, GCS and HDFS.
Nothing is ever written to an input folder.
"""

from __future__ import annotations

import os
import re
from collections import deque
from collections.abc import Iterator, Sequence
from functools import cached_property

import pandas as pd
from pyarrow import fs
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, lit

from spendsift.functions.columns import union_by_name
from spendsift.functions.money import total
from spendsift.functions.paths import is_csv_name
from spendsift.sources.file_access import (
    FileSystemPool,
    estimate_task_count,
    with_file_bytes,
)
from spendsift.sources.formats import FALLBACK_ENCODING, decode
from spendsift.sources.ranges import read_in_chunks
from spendsift.sources.records import (
    LARGE_FILE_BYTES,
    ChunkedFiles,
    Transform,
    with_header_text,
)
from spendsift.storage import hadoop_path
from spendsift.workspace import materialize

# After listing this many entries, a task returns its unvisited folders for redistribution.
ENTRIES_PER_TASK = 20_000
# Opening a file takes about as long as reading this many bytes.
_OPEN_COST_BYTES = 16 * 2**10
_LISTING_SCHEMA = "file_path string, kind string, size_bytes bigint, error string"


class FolderArchive:
    """An archive backed by a list of file and folder paths.

    A folder expands recursively to the CSV files under it. Paths are literal and must be
    accessible from every executor. ``any_name`` also accepts explicit non-CSV file paths.
    """

    def __init__(
        self,
        spark: SparkSession,
        paths: Sequence[str | os.PathLike],
        fallback_encoding: str = FALLBACK_ENCODING,
        large_file_bytes: int = LARGE_FILE_BYTES,
        any_name: bool = False,
    ):
        self.spark = spark
        self._paths = sorted({qualify_path(spark, path) for path in paths})
        self._fallback_encoding = fallback_encoding
        self._large_file_bytes = large_file_bytes
        self._any_name = any_name

    def requested(self) -> DataFrame:
        """Return each requested ``file_path`` once, with ``found``, ``size_bytes`` and ``error``."""
        return self._requested

    def open(
        self, add_dialect: Transform, selected_df: DataFrame | None = None
    ) -> ChunkedFiles:
        """Open the files in ``selected_df``, a subset of ``requested`` (default: all)."""
        found_df = (self._requested if selected_df is None else selected_df).where(
            "found"
        )
        is_large = coalesce(col("size_bytes") > self._large_file_bytes, lit(False))
        small_files_df = read_files(found_df.where(~is_large))
        chunks_df = None
        if not found_df.where(is_large).isEmpty():
            large_files_df = found_df.where(is_large).select(
                "file_path", "size_bytes", "error"
            )
            checked_df = materialize(
                with_file_bytes(
                    large_files_df, _check_readable, estimate_task_count(self.spark, 0)
                )
            )
            is_unreadable = col("file_bytes").isNull()
            small_files_df = small_files_df.unionByName(
                checked_df.where(is_unreadable).drop("size_bytes")
            )
            chunks_df = read_in_chunks(
                checked_df.where(~is_unreadable),
                add_dialect,
                self._fallback_encoding,
                self._large_file_bytes,
            ).withColumn("error", lit(None).cast("string"))
        whole_files_df = with_header_text(
            add_dialect(decode(small_files_df, self._fallback_encoding))
        )
        return ChunkedFiles(whole_files_df.withColumn("piece", lit(0)), chunks_df)

    def in_batches(self, batch_id: Column, num_batches: int) -> list[FolderArchive]:
        """Reuse this archive for every batch, since ``open`` reads only the selected files."""
        return [self] * num_batches

    @cached_property
    def _requested(self) -> DataFrame:
        entries_df = list_files(self.spark, self._paths)
        is_requested = is_csv_name("file_path") | (col("kind") == "closed")
        if self._any_name:
            is_requested |= col("file_path").isin(self._paths)
        is_found = (col("kind") != "missing").alias("found")
        files_df = entries_df.where(is_requested).select(
            "file_path", is_found, "size_bytes", "error"
        )
        return materialize(files_df.dropDuplicates(["file_path"]))


def qualify_path(spark: SparkSession, path: str | os.PathLike) -> str:
    """Normalize a path: absolute, without a trailing slash, and with a scheme if remote."""
    path = _decode_for_display(os.fspath(path).encode(errors="surrogateescape"))
    if path.startswith("file:"):
        return os.path.abspath(re.sub("^file:/*", "/", path))
    if "://" in path:
        return path.rstrip("/")
    default_file_system, _ = hadoop_path(spark, "/")
    if default_file_system.getScheme() == "file":
        return os.path.abspath(os.path.expanduser(path))
    return default_file_system.makeQualified(hadoop_path(spark, path)[1]).toString()


def list_files(
    spark: SparkSession, paths: Sequence[str], entries_per_task: int = ENTRIES_PER_TASK
) -> DataFrame:
    """Walk the paths in parallel, returning ``file_path``, ``kind``, ``size_bytes`` and ``error``.

    ``kind`` is ``file``, ``missing`` or ``closed``. The last marks an unreadable entry: a path
    where permission is denied, or a folder or CSV file whose name is not valid UTF-8.
    """

    def list_partition(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        file_systems = FileSystemPool()
        for batch in batches:
            entries = _walk(file_systems, batch["file_path"], entries_per_task)
            yield pd.DataFrame(entries, columns=range(4), dtype=object)

    pending_df = spark.createDataFrame([(path,) for path in paths], "file_path string")
    listing_dfs = []
    while True:
        repartitioned_df = pending_df.repartition(
            spark.sparkContext.defaultParallelism, "file_path"
        )
        entries_df = materialize(
            repartitioned_df.mapInPandas(list_partition, _LISTING_SCHEMA)
        )
        listing_dfs.append(entries_df.where(col("kind") != "folder"))
        pending_df = (
            entries_df.where(col("kind") == "folder").select("file_path").distinct()
        )
        if pending_df.isEmpty():
            return union_by_name(listing_dfs)


def read_files(listing_df: DataFrame) -> DataFrame:
    """Read each listed file into ``file_bytes``, or set ``error`` if it is missing or unreadable."""
    (cost_bytes,) = listing_df.agg(total(col("size_bytes") + _OPEN_COST_BYTES)).first()
    requests_df = listing_df.select("file_path", "size_bytes", "error")
    num_tasks = estimate_task_count(listing_df.sparkSession, cost_bytes)
    return with_file_bytes(requests_df, _read, num_tasks).drop("size_bytes")


def _walk(
    file_systems: FileSystemPool, paths: Sequence[str], entry_budget: int
) -> Iterator[tuple]:
    """Traverse ``paths`` breadth-first, descending until ``entry_budget`` is exhausted."""
    queue = deque((path, None) for path in paths)
    while queue:
        path, listed = queue.popleft()
        try:
            info = file_systems.info(path) if listed is None else listed
            if info.type == fs.FileType.File:
                yield path, "file", info.size, None
            elif info.type != fs.FileType.Directory:
                yield path, "missing", None, None
            elif listed is not None and os.path.islink(path):
                continue
            elif listed is not None and entry_budget <= 0:
                yield path, "folder", None, None
            else:
                children = file_systems.children(path)
                entry_budget -= len(children)
                yield from _enqueue(queue, path.rstrip("/"), children)
        except PermissionError as error:
            yield path, "closed", None, _format_error(error)


def _enqueue(
    queue: deque, folder: str, children: Sequence[fs.FileInfo]
) -> Iterator[tuple]:
    """Enqueue a folder's entries, yielding errors for folders and CSVs with non-UTF-8 names."""
    for child in children:
        try:
            queue.append((f"{folder}/{child.base_name}", child))
        except UnicodeDecodeError as error:
            name = _decode_for_display(error.object)
            if child.type == fs.FileType.Directory or name.strip().lower().endswith(
                ".csv"
            ):
                yield f"{folder}/{name}", "closed", None, "The name is not valid UTF-8."


def _read(
    file_systems: FileSystemPool, listed: dict, length: int | None = None
) -> dict:
    if listed["size_bytes"] is None:
        return {"file_bytes": None}
    try:
        with file_systems.open(listed["file_path"]) as file:
            return {"file_bytes": file.read(length)}
    # Other errors may be transient, so let them fail the task and have Spark retry it.
    except (FileNotFoundError, PermissionError) as error:
        return {"file_bytes": None, "error": _format_error(error)}


def _format_error(error: OSError) -> str:
    return f"{type(error).__name__}: {error}"


def _decode_for_display(name: bytes) -> str:
    return name.decode(errors="backslashreplace")


def _check_readable(file_systems: FileSystemPool, listed: dict) -> dict:
    return _read(file_systems, listed, length=0)
