"""Load a large archive into a stored expense table in resumable batches."""

from __future__ import annotations

import math
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count, lit, nullif, pmod, xxhash64

from spendsift.functions.columns import long_array
from spendsift.functions.money import total
from spendsift.operators.categorize import LABEL_COLUMNS, Rulebook
from spendsift.operators.expenses import find_expenses
from spendsift.schema import POSITION_KEYS
from spendsift.sinks.store import TableStore, StoreTransaction
from spendsift.sources.archives import Archive
from spendsift.sources.statements import load_statements
from spendsift.workspace import materialize, run_concurrently, temporary_tables

EXPENSE_COLUMNS = (
    "file_path",
    *POSITION_KEYS,
    "posted_date",
    "description",
    "description_clean",
    "signed_amount",
    "existing_category",
    *LABEL_COLUMNS,
)
FILES_PER_BATCH = 1_000_000
# File paths are hashed into this many buckets, and each batch is a set of buckets.
_NUM_HASH_BUCKETS = 2**14
# Files with these statuses may load successfully on a retry.
RETRYABLE_STATUSES = ("missing", "unreadable")


class FileBatch(NamedTuple):
    """A batch of files from ``find_pending_files``, and the archive to read them from."""

    files: DataFrame
    archive: Archive


class ExpenseArchive:
    """A store of labelled ``expenses`` and a load log of their source ``files``.

    A batch's expenses and load log entries are committed atomically, so a file is either fully
    loaded or not visible at all. Missing or unreadable files are retried by the next load, which
    replaces their log entries.
    """

    def __init__(self, spark: SparkSession, path: str, rulebook: Rulebook):
        self.store = TableStore(spark, path)
        self._rulebook = rulebook

    def load(self, archive: Archive, min_batches: int = 1) -> int:
        """Load the requested files that are still pending and return the number of batches."""
        batches = self.pending_batches(archive, min_batches)
        for batch in batches:
            self.write_batch(batch).commit()
        return len(batches)

    def pending_batches(
        self, archive: Archive, min_batches: int = 1
    ) -> list[FileBatch]:
        """Split the pending files into batches by path hash.

        A new store gets one batch even if there are no files, so that its tables are created.
        """
        pending_df = materialize(find_pending_files(archive, self.store))
        bucket = pmod(xxhash64("file_path"), _NUM_HASH_BUCKETS).cast("int")
        bucket_sizes = dict(pending_df.groupBy(bucket).count().collect())
        target_batches = max(
            min_batches, math.ceil(sum(bucket_sizes.values()) / FILES_PER_BATCH)
        )
        num_batches = max(
            min(target_batches, len(bucket_sizes)), 0 if "files" in self.store else 1
        )
        bucket_to_batch = {
            bucket_id: i % num_batches
            for i, bucket_id in enumerate(sorted(bucket_sizes))
        }
        batch_id = nullif(
            long_array(bucket_to_batch.get(n, -1) for n in range(_NUM_HASH_BUCKETS))[
                bucket
            ],
            lit(-1),
        )
        batch_archives = enumerate(archive.in_batches(batch_id, num_batches))
        return [
            FileBatch(pending_df.filter(batch_id == i), batch_archive)
            for i, batch_archive in batch_archives
        ]

    def write_batch(self, batch: FileBatch) -> StoreTransaction:
        """Stage a batch's expenses and load log entries, and return the uncommitted transaction."""
        txn = self.store.begin()
        write_expenses(txn, batch, self._rulebook)
        return txn

    def expenses(self) -> DataFrame:
        """Return the stored expenses."""
        return self.store.read("expenses")

    def files(self) -> DataFrame:
        """Return each processed file with its load status and expense totals."""
        totals_df = (
            self.expenses()
            .groupBy("file_path")
            .agg(
                count("*").alias("expenses"),
                count("matched_category").alias("matched"),
                total("signed_amount").alias("total_amount"),
            )
        )
        return self.store.read("files").join(totals_df, "file_path", "left").fillna(0)


def find_pending_files(archive: Archive, store: TableStore) -> DataFrame:
    """Return the requested files that are new or retryable; ``recorded`` flags the retries."""
    requested_df = archive.requested()
    load_log_df = store.read("files", like=requested_df.withColumn("status", lit("")))
    status = col("status")
    is_still_missing = (status == "missing") & ~col("found")
    return (
        requested_df.join(
            load_log_df.select("file_path", "status"), "file_path", "left"
        )
        .filter(
            status.isNull() | (status.isin(*RETRYABLE_STATUSES) & ~is_still_missing)
        )
        .select(*requested_df.columns, status.isNotNull().alias("recorded"))
    )


def write_expenses(txn: StoreTransaction, batch: FileBatch, rulebook: Rulebook) -> None:
    """Stage a batch's labelled expenses and per-file load statuses in a transaction."""
    retry_df = batch.files.filter("recorded").select("file_path")
    if not retry_df.isEmpty():
        txn.delete("files", retry_df)
    with temporary_tables(batch.archive.spark) as materialize_temp:
        load_result = load_statements(batch.archive, batch.files, materialize_temp)
        labelled_df = rulebook.categorize(
            find_expenses(load_result.rows, sources=load_result.sources)
        )
        run_concurrently(
            batch.archive.spark,
            lambda: txn.append("expenses", labelled_df.select(*EXPENSE_COLUMNS)),
            lambda: txn.append("files", load_result.report),
        )
