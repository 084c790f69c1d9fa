"""Relabel the stored expense history after the keyword rules change."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit

from spendsift.operators.categorize import LABEL_COLUMNS, Rulebook
from spendsift.operators.expenses import find_expenses
from spendsift.schema import POSITION_KEYS
from spendsift.sinks.store import TableStore

# Store the description and bank-provided category too, so relabelling never rereads statements.
_FACT_COLUMNS = (
    "row_id",
    *POSITION_KEYS,
    "posted_date",
    "description",
    "existing_category",
    "signed_amount",
)
_PREVIOUS_LABEL_COLUMNS = {"old_category": "category", "old_group": "category_group"}


class ExpenseHistory:
    """A store of labelled ``expenses`` and an audit log of their category ``changes``."""

    def __init__(self, spark: SparkSession, path: str):
        self.store = TableStore(spark, path)

    def create(self, rows: DataFrame, rulebook: Rulebook) -> None:
        """Initialize the history from raw statement rows."""
        labelled_df = rulebook.categorize(find_expenses(rows))
        txn = self.store.begin()
        output_cols = (
            name
            for name in (*_FACT_COLUMNS, *LABEL_COLUMNS)
            if name in labelled_df.columns
        )
        txn.overwrite("expenses", labelled_df.select(*output_cols))
        txn.commit()

    def relabel(self, rulebook: Rulebook) -> DataFrame:
        """Relabel all expenses without a shuffle and return totals per category transition.

        An expense that no longer matches any rule falls back to the bank-provided category, never
        to the category assigned by a previous rule.
        """
        txn = self.store.begin()
        history_df = self.expenses().withColumns(
            {old: col(current) for old, current in _PREVIOUS_LABEL_COLUMNS.items()}
        )
        relabelled_df = txn.overwrite("expenses", rulebook.categorize(history_df))
        transitions_df = relabelled_df.withColumnsRenamed(
            {"category": "new_category", "category_group": "new_group"}
        ).withColumn("changed", col("old_category") != col("new_category"))
        changes_df = transitions_df.filter("changed").drop("changed")
        txn.append(
            "changes", changes_df.withColumn("relabelling", lit(self.store.version))
        )
        txn.commit()
        return transitions_df.groupBy(
            "old_category", "new_category", "old_group", "new_group", "changed"
        ).agg(
            count("*").alias("expenses"), F.sum("signed_amount").alias("total_amount")
        )

    def expenses(self) -> DataFrame:
        """Return the stored expenses with their current labels."""
        return self.store.read("expenses").drop(*_PREVIOUS_LABEL_COLUMNS)

    def changes(self) -> DataFrame:
        """Return the category change log; the ``relabelling`` column orders the runs."""
        return self.store.read("changes")
