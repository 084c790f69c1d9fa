"""Incrementally update stored tables when a bank re-exports a statement.

A source's latest export replaces all of its existing rows. Stored rows track the export they came
from, so merges are idempotent and exports can be merged in any order.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, when

from spendsift.functions.dates import month_key
from spendsift.operators.categorize import Rulebook
from spendsift.operators.expenses import filter_valid_dates, find_expenses
from spendsift.operators.exports import (
    EXPORT_KEY,
    get_incremental_exports,
    select_export_rows,
)
from spendsift.schema import CELL_COLUMNS, POSITION_KEYS, SOURCE_KEYS
from spendsift.sinks.store import TableStore, StoreTransaction
from spendsift.workspace import temporary_tables

_MONTHLY_KEYS = ["month", "category_group"]


class StatementTable:
    """Stored statement rows with all raw columns; ``exported_at`` is null for the initial load."""

    def __init__(self, spark: SparkSession, path: str):
        self.store = TableStore(spark, path)

    def create(self, rows: DataFrame) -> None:
        """Initialize the table from raw statement rows."""
        txn = self.store.begin()
        txn.overwrite(
            "rows",
            _as_initial_load(rows).select(*POSITION_KEYS, "exported_at", *CELL_COLUMNS),
        )
        txn.commit()

    def merge(self, reexports_df: DataFrame) -> None:
        """Upsert each source that has a newer export. Only those sources' rows are written."""
        updates_df = select_export_rows(
            reexports_df, get_incremental_exports(reexports_df, self.rows())
        )
        txn = self.store.begin()
        txn.upsert(
            "rows",
            updates_df.select(*POSITION_KEYS, "exported_at", *CELL_COLUMNS),
            SOURCE_KEYS,
            row_key=["source_row"],
        )
        txn.commit()

    def rows(self) -> DataFrame:
        """Return the stored rows."""
        return self.store.read("rows")


class MonthlyTotals:
    """A stored monthly ``report`` and its per-source subtotals, kept in the ``shares`` table.

    The subtotals make refreshes incremental: only re-exported sources are labelled, and the other
    statements are never reread.
    """

    def __init__(self, spark: SparkSession, path: str, rulebook: Rulebook):
        self.store = TableStore(spark, path)
        self._rulebook = rulebook

    def create(self, rows: DataFrame) -> None:
        """Initialize the report from raw statement rows."""
        txn = self.store.begin()
        txn.overwrite("shares", self._shares(_as_initial_load(rows)))
        self._commit_with_report(txn)

    def refresh(self, reexports_df: DataFrame) -> DataFrame:
        """Apply newer exports and return the old and new total for each month and group."""
        old_report_df = self.report()
        txn = self.store.begin()
        with temporary_tables(self.store.spark) as materialize_temp:
            exports_df = materialize_temp(
                get_incremental_exports(reexports_df, self.store.read("shares"))
            )
            subtotals_df = self._shares(
                materialize_temp(select_export_rows(reexports_df, exports_df))
            )
            # Add a marker row with a null month to track each export, even if it has no expenses.
            subtotals_df = subtotals_df.unionByName(
                exports_df, allowMissingColumns=True
            )
            txn.upsert("shares", subtotals_df, SOURCE_KEYS, row_key=_MONTHLY_KEYS)
        self._commit_with_report(txn)
        return compare_totals(old_report_df, self.report())

    def report(self) -> DataFrame:
        """Return the stored total for each month and group."""
        return self.store.read("report")

    def _shares(self, rows: DataFrame) -> DataFrame:
        labelled_df = self._rulebook.categorize(filter_valid_dates(find_expenses(rows)))
        by_month = labelled_df.withColumn("month", month_key("posted_date")).groupBy(
            *EXPORT_KEY, *_MONTHLY_KEYS
        )
        return by_month.agg(F.sum("signed_amount").alias("total_amount"))

    def _commit_with_report(self, txn: StoreTransaction) -> None:
        subtotals_df = txn.read("shares").filter(col("month").isNotNull())
        report_df = subtotals_df.groupBy(_MONTHLY_KEYS).agg(
            F.sum("total_amount").alias("total_amount")
        )
        txn.overwrite("report", report_df)
        txn.commit()


def compare_totals(old_df: DataFrame, new_df: DataFrame) -> DataFrame:
    """Diff two versions of the monthly report, recording each total's change type in ``action``."""
    old_total = col("old_total")
    new_total = col("new_total")
    action = (
        when(old_total.isNull(), "inserted")
        .when(new_total.isNull(), "deleted")
        .when(old_total == new_total, "unchanged")
        .otherwise("updated")
    )
    joined_df = old_df.withColumnRenamed("total_amount", "old_total").join(
        new_df.withColumnRenamed("total_amount", "new_total"), _MONTHLY_KEYS, "full"
    )
    return joined_df.withColumn("action", action)


def _as_initial_load(rows: DataFrame) -> DataFrame:
    return rows.withColumn("exported_at", lit(None).cast("timestamp"))
