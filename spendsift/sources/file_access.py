"""File system access from within executor tasks."""

from __future__ import annotations

import math
import re
from collections.abc import Callable, Iterator

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

_BYTES_PER_TASK = 64 * 2**20
_BYTES_PER_BATCH = 8 * 2**20


class FileSystemPool:
    """Opens literal paths, local or ``scheme://host/...``, with one connection per host."""

    def __init__(self):
        self._by_root = {"": (fs.LocalFileSystem(), "")}

    def info(self, location: str) -> fs.FileInfo:
        """Return the type and size of the entry at ``location``."""
        file_system, path = self._resolve(location)
        return file_system.get_file_info(path)

    def children(self, location: str) -> list[fs.FileInfo]:
        """List a folder's entries, non-recursively."""
        file_system, path = self._resolve(location)
        return file_system.get_file_info(fs.FileSelector(path, allow_not_found=True))

    def open(self, location: str) -> pa.NativeFile:
        """Open a file for random-access reads."""
        file_system, path = self._resolve(location)
        return file_system.open_input_file(path)

    def create(self, location: str) -> pa.NativeFile:
        """Open a new file for writing."""
        file_system, path = self._resolve(location)
        return file_system.open_output_stream(path, compression=None)

    def _resolve(self, location: str) -> tuple[fs.FileSystem, str]:
        root, path = re.fullmatch(r"(?s)(\w+://[^/]*|)(.*)", location).groups()
        if root not in self._by_root:
            self._by_root[root] = fs.FileSystem.from_uri(
                re.sub("^s3[an]:", "s3:", root)
            )
        file_system, base_path = self._by_root[root]
        return file_system, base_path.rstrip("/") + path


def with_file_bytes(
    requests_df: DataFrame,
    read_fn: Callable[[FileSystemPool, dict], dict],
    num_tasks: int,
) -> DataFrame:
    """Add ``file_bytes`` by calling ``read_fn`` on each request, across ``num_tasks`` tasks.

    ``read_fn`` returns a dict containing ``file_bytes`` and any request columns to overwrite.
    """

    def read_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        file_systems = FileSystemPool()
        for batch in batches:
            schema = batch.schema.append(pa.field("file_bytes", pa.binary()))
            buffer, buffered_bytes = [], 0
            for request in batch.to_pylist():
                buffer.append(request | read_fn(file_systems, request))
                buffered_bytes += len(buffer[-1]["file_bytes"] or b"")
                if buffered_bytes >= _BYTES_PER_BATCH:
                    yield pa.RecordBatch.from_pylist(buffer, schema)
                    buffer, buffered_bytes = [], 0
            yield pa.RecordBatch.from_pylist(buffer, schema)

    schema = requests_df.withColumn("file_bytes", lit(None).cast("binary")).schema
    return requests_df.repartition(num_tasks).mapInArrow(read_partition, schema)


def estimate_task_count(spark: SparkSession, size_bytes: int) -> int:
    """Return the number of tasks to use for reading ``size_bytes`` of data."""
    return max(
        spark.sparkContext.defaultParallelism, math.ceil(size_bytes / _BYTES_PER_TASK)
    )
