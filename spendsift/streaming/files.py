"""Ingest incoming statement files into a stored table of labelled expenses."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, min_by, struct

from spendsift.operators.categorize import Rulebook
from spendsift.plans.archive_load import FileBatch, find_pending_files, write_expenses
from spendsift.sinks.store import TableStore, StoreTransaction
from spendsift.sources.archives import TableArchive, filter_csv_files
from spendsift.sources.folders import FolderArchive
from spendsift.streaming.job import StreamJob
from spendsift.workspace import temporary_tables


class StatementFileStream(StreamJob):
    """Appends each new file's rows to ``expenses`` and records every CSV file in ``files``.

    The input is either ``read_folder_stream`` or a stream of whole files. Files arrive complete, so
    their detected sign convention is final. A recorded path is retried only if it was missing or
    unreadable.
    """

    result_table = "expenses"

    def __init__(self, spark: SparkSession, path: str, rulebook: Rulebook):
        super().__init__(spark, path)
        self._rulebook = rulebook

    def prepare(self, stream: DataFrame) -> DataFrame:
        return stream if "folder" in stream.columns else filter_csv_files(stream)

    def apply(
        self, batch: DataFrame, store: TableStore, transaction: StoreTransaction
    ) -> None:
        with temporary_tables(self.spark) as persist:
            if "folder" in batch.columns:
                archive = FolderArchive(
                    self.spark, [row.folder for row in batch.collect()]
                )
            else:
                archive = TableArchive(batch)
            pending_files = persist(find_pending_files(archive, store))
            # Deduplicating shuffles file contents, so do it only in the rare batch with duplicate paths.
            if (
                not pending_files.groupBy("file_path")
                .count()
                .filter(col("count") > 1)
                .isEmpty()
            ):
                earliest_readable = struct(col("file_bytes").isNull(), "modified_at")
                first_content = min_by("file_bytes", earliest_readable).alias(
                    "file_bytes"
                )
                archive = TableArchive(
                    persist(batch.groupBy("file_path").agg(first_content))
                )
                pending_files = pending_files.distinct()
            if "files" not in store or not pending_files.isEmpty():
                write_expenses(
                    transaction, FileBatch(pending_files, archive), self._rulebook
                )
