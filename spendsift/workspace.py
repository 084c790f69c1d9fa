"""Scratch space on shared storage, so that intermediate results survive executor loss.

All data is written to unique subdirectories of ``spark.checkpoint.dir``.
"""

from __future__ import annotations

import atexit
import shutil
import tempfile
import uuid
from collections.abc import Callable, Iterator
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from typing import TypeVar

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession

from spendsift.storage import hadoop_path, literal

CHECKPOINT_DIR_KEY = "spark.checkpoint.dir"

T = TypeVar("T")


def get_checkpoint_dir(spark: SparkSession) -> str:
    """Return the checkpoint directory. If unset, use a temporary directory (local mode only)."""
    spark_context = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get(CHECKPOINT_DIR_KEY, None) or spark_context.getCheckpointDir()
    )
    if not checkpoint_dir:
        if not spark_context.master.startswith("local"):
            raise RuntimeError(
                f"Set {CHECKPOINT_DIR_KEY} to a folder that all executors share."
            )
        temp_dir = tempfile.mkdtemp(prefix="spendsift-")
        atexit.register(shutil.rmtree, temp_dir, ignore_errors=True)
        checkpoint_dir = f"file:{temp_dir}"
    if not spark_context.getCheckpointDir():
        spark_context.setCheckpointDir(checkpoint_dir)
    return checkpoint_dir.rstrip("/")


def create_scratch_dir(spark: SparkSession, purpose: str) -> str:
    """Create an empty, uniquely named scratch directory that is deleted on application exit."""
    scratch_dir = f"{get_checkpoint_dir(spark)}/{purpose}-{uuid.uuid4().hex}"
    file_system, path = hadoop_path(spark, scratch_dir)
    file_system.mkdirs(path)
    file_system.deleteOnExit(path)
    return scratch_dir


def materialize(table: DataFrame) -> DataFrame:
    """Compute ``table`` once and return it as a Parquet scan.

    Downstream steps benefit from column pruning, and Spark plans their joins using the
    table's actual size.
    """
    return _write_and_scan(table, create_scratch_dir(table.sparkSession, "table"))


@contextmanager
def temporary_tables(spark: SparkSession) -> Iterator[Callable[[DataFrame], DataFrame]]:
    """Yield a function like ``materialize`` whose tables are deleted when the context exits."""
    scratch_dir = create_scratch_dir(spark, "tables")
    try:
        yield lambda table: _write_and_scan(table, scratch_dir)
    finally:
        file_system, path = hadoop_path(spark, scratch_dir)
        file_system.delete(path, True)
        file_system.cancelDeleteOnExit(path)


@contextmanager
def session_setting(spark: SparkSession, name: str, value: str) -> Iterator[None]:
    """Temporarily override a Spark session config value."""
    previous_value = spark.conf.get(name)
    spark.conf.set(name, value)
    try:
        yield
    finally:
        # If another thread had already set this value, that thread is responsible for restoring it.
        if previous_value != value:
            spark.conf.set(name, previous_value)


def pin(table: DataFrame) -> DataFrame:
    """Checkpoint ``table`` to keep its partitioning and row order stable."""
    get_checkpoint_dir(table.sparkSession)
    return table.checkpoint()


def run_concurrently(spark: SparkSession, *actions: Callable[[], T]) -> list[T]:
    """Run independent Spark actions concurrently, so straggler tasks overlap with other work."""
    with ThreadPoolExecutor(max_workers=len(actions) or 1) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(action)) for action in actions
        ]
        return [future.result() for future in futures]


def _write_and_scan(table: DataFrame, folder: str) -> DataFrame:
    path = f"{folder}/{uuid.uuid4().hex}"
    table.write.parquet(path)
    return table.sparkSession.read.schema(table.schema).parquet(literal(path))
