"""The ``Archive`` protocol for file collections, and its table-backed implementation."""

from __future__ import annotations

from copy import copy
from typing import Protocol

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, explode, lit, octet_length, rtrim, when

from spendsift.functions.paths import (
    folder_of,
    folders_above,
    is_csv_name,
    path_basename,
)
from spendsift.operators.skew import salted_join
from spendsift.sources.formats import FALLBACK_ENCODING, decode
from spendsift.sources.records import (
    LARGE_FILE_BYTES,
    ChunkedFiles,
    Transform,
    split_into_chunks,
    with_header_text,
)
from spendsift.storage import literal
from spendsift.workspace import create_scratch_dir


class Archive(Protocol):
    """A set of input files: a ``TableArchive`` or a ``spendsift.sources.folders.FolderArchive``."""

    spark: SparkSession

    def requested(self) -> DataFrame:
        """Return each distinct requested ``file_path`` with a ``found`` flag."""

    def open(
        self, add_dialect: Transform, selected_df: DataFrame | None = None
    ) -> ChunkedFiles:
        """Open at least the files in ``selected_df``, a subset of ``requested`` (default: all)."""

    def in_batches(self, batch_id: Column, num_batches: int) -> list[Archive]:
        """Return one archive per batch. ``batch_id`` evaluates to a file's batch, or null."""


class TableArchive:
    """A table with one row per file: ``file_path``, and ``file_bytes`` or decoded ``file_text``.

    Millions of small exports are far cheaper to store and scan this way than as individual files.
    With ``input_paths``, only the matching CSV files are requested; otherwise every row is.

    File contents are scanned once and never shuffled, so they are not joined to the requested
    paths. Every CSV file is parsed in its input partition, and callers filter the results.
    """

    def __init__(
        self,
        files: DataFrame,
        input_paths: DataFrame | None = None,
        fallback_encoding: str = FALLBACK_ENCODING,
        large_file_bytes: int = LARGE_FILE_BYTES,
    ):
        self.spark = files.sparkSession
        self._files = files
        self._input_paths = input_paths
        self._fallback_encoding = fallback_encoding
        self._large_file_bytes = large_file_bytes
        self._content = "file_bytes" if "file_bytes" in files.columns else "file_text"

    def requested(self) -> DataFrame:
        """Return each distinct requested ``file_path`` with a ``found`` flag."""
        found_df = self._files.select("file_path", lit(True).alias("found"))
        if self._input_paths is None:
            return found_df
        requested_df = expand_paths(self._input_paths, self._files)
        return requested_df.join(found_df, "file_path", "left").fillna({"found": False})

    def open(
        self, add_dialect: Transform, selected_df: DataFrame | None = None
    ) -> ChunkedFiles:
        """Open every file that may have been requested, regardless of ``selected_df``."""
        files = (
            self._files if self._input_paths is None else filter_csv_files(self._files)
        )
        error = when(
            col(self._content).isNull(), "The archive holds no content for this file."
        )
        files = files.select("file_path", self._content, error.alias("error"))
        if self._content == "file_bytes":
            files = decode(files, self._fallback_encoding)
        chunks_df = split_into_chunks(
            with_header_text(add_dialect(files)), self._large_file_bytes
        )
        return ChunkedFiles(
            chunks_df, is_exact=selected_df is None and self._input_paths is None
        )

    def in_batches(self, batch_id: Column, num_batches: int) -> list[Archive]:
        """Partition the files by ``batch_id`` in one scan, so each batch reads only its own."""
        files = self._files.select("file_path", self._content, batch_id.alias("batch"))
        if num_batches > 1:
            path = f"{create_scratch_dir(self.spark, 'batches')}/files"
            files.dropna(subset="batch").write.partitionBy("batch").parquet(path)
            files = self.spark.read.schema(files.schema).parquet(literal(path))
        archives = [copy(self) for _ in range(num_batches)]
        for index, archive in enumerate(archives):
            archive._files = files.filter(col("batch") == index)
        return archives


def filter_csv_files(files: DataFrame) -> DataFrame:
    """Return the files that have a CSV extension."""
    return files.filter(is_csv_name("file_path"))


def expand_paths(input_paths: DataFrame, files: DataFrame) -> DataFrame:
    """Expand file and folder arguments into distinct ``file_path`` values.

    A folder expands recursively to the CSV files under it. Any other CSV path is returned as is,
    whether or not it exists. Exploding each file's ancestor folders turns the prefix match into
    an equi-join, which is salted because the top-level folders contain every file and cause skew.
    """
    inputs_df = input_paths.withColumn("folder", rtrim("input_path", lit("/")))
    ancestors_df = files.select(
        "file_path", explode(folders_above("file_path")).alias("folder")
    )
    folders_df = inputs_df.select("folder").distinct()
    folder_files_df = salted_join(
        filter_csv_files(ancestors_df),
        folders_df,
        ["folder"],
        ["file_path"],
        "left_semi",
    )
    csv_named_folders_df = (
        ancestors_df.filter(is_csv_name("folder")).select("folder").distinct()
    )
    explicit_files_df = filter_csv_files(
        inputs_df.withColumnRenamed("input_path", "file_path")
    ).distinct()
    explicit_files_df = explicit_files_df.join(
        csv_named_folders_df, "folder", "left_anti"
    )
    return (
        folder_files_df.select("file_path")
        .union(explicit_files_df.select("file_path"))
        .distinct()
    )


def discover_files(input_paths: DataFrame, files: DataFrame) -> DataFrame:
    """Expand the input paths and add each file's folder, name, ``found`` flag and size."""
    sizes_df = files.select(
        "file_path",
        lit(True).alias("found"),
        octet_length("file_bytes").cast("bigint").alias("size_bytes"),
    )
    requested_df = with_lineage(expand_paths(input_paths, files))
    return requested_df.join(sizes_df, "file_path", "left").fillna({"found": False})


def with_lineage(df: DataFrame) -> DataFrame:
    """Add ``source_dir`` and ``source_file`` columns derived from ``file_path``."""
    return df.withColumns(
        {
            "source_dir": folder_of("file_path"),
            "source_file": path_basename("file_path"),
        }
    )
