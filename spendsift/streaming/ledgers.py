"""Streaming jobs that maintain the expense ledger and monthly totals from statement rows.

A source's rows may span several batches, and later rows can change its inferred sign mode. Both
jobs keep running sign counts per source and reprocess history only for sources whose mode changed.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, lit, struct

from spendsift.functions.columns import union_by_name
from spendsift.functions.dates import month_key
from spendsift.functions.money import MONEY_TOTAL
from spendsift.functions.text import is_missing
from spendsift.operators import signs
from spendsift.operators.categorize import LABEL_COLUMNS, Rulebook
from spendsift.operators.expenses import (
    filter_valid_dates,
    explode_expenses_by_sign_mode,
    filter_expenses,
)
from spendsift.operators.skew import salted_join
from spendsift.schema import POSITION_KEYS, SOURCE_KEYS, TEXT_COLUMNS
from spendsift.sinks.store import PARTITION_COLUMN, TableStore, StoreTransaction
from spendsift.streaming.job import NUM_BUCKETS, StreamJob, touched_by
from spendsift.workspace import run_concurrently

_MONTHLY_KEYS = ["month", "category_group"]


class ExpenseLedgerStream(StreamJob):
    """Maintains the ``ledger`` table of categorized expenses for all rows processed so far."""

    result_table = "ledger"

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        rulebook: Rulebook,
        buckets: int = NUM_BUCKETS,
    ):
        super().__init__(spark, path, buckets)
        self._rulebook = rulebook

    def apply(
        self, batch: DataFrame, store: TableStore, transaction: StoreTransaction
    ) -> None:
        batch = self.in_buckets(batch, "source_dir")
        value_columns = ["posted_date", *TEXT_COLUMNS, "debit", "amount"]
        rows = batch.select("row_id", *POSITION_KEYS, *value_columns, PARTITION_COLUMN)
        # Only rows with an amount can become expenses when their source's sign mode changes.
        sign_modes, _ = run_concurrently(
            self.spark,
            lambda: update_sign_counts(batch, store, transaction),
            lambda: transaction.append(
                "amount_rows", rows.filter(~is_missing("amount"))
            ),
        )
        flipped_sources = sign_modes.filter("flipped").select(*SOURCE_KEYS)
        if not flipped_sources.isEmpty():
            transaction.delete("ledger", flipped_sources, row_key=["source_row"])
            history = touched_by(
                sign_modes.filter("flipped"), store.read("amount_rows")
            )
            rows = union_by_name(
                [
                    rows,
                    salted_join(
                        history,
                        flipped_sources,
                        SOURCE_KEYS,
                        ["source_row"],
                        "left_semi",
                    ),
                ]
            )
        rows_with_mode = salted_join(
            rows,
            sign_modes.select(*SOURCE_KEYS, "sign_mode"),
            SOURCE_KEYS,
            ["source_row"],
        )
        entries = self._rulebook.categorize(filter_expenses(rows_with_mode)).select(
            "row_id",
            *POSITION_KEYS,
            "posted_date",
            "description_clean",
            "sign_mode",
            "signed_amount",
            *LABEL_COLUMNS,
        )
        transaction.append("ledger", entries)


class MonthlyTotalsStream(StreamJob):
    """Maintains the ``report`` table of expense counts and totals by month and category group.

    Each row is categorized once. The ``shares`` table stores each source's contributions under
    every sign mode, so a mode change only subtracts the old mode's and adds the new mode's.
    """

    result_table = "report"

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        rulebook: Rulebook,
        buckets: int = NUM_BUCKETS,
    ):
        super().__init__(spark, path, buckets)
        self._rulebook = rulebook

    def apply(
        self, batch: DataFrame, store: TableStore, transaction: StoreTransaction
    ) -> None:
        batch = self.in_buckets(batch, "source_dir")
        sign_modes, contributions = run_concurrently(
            self.spark,
            lambda: update_sign_counts(batch, store, transaction),
            lambda: transaction.append("shares", self._shares(batch)),
        )
        deltas = [_weight_contributions(contributions, sign_modes, "sign_mode", 1)]
        flipped_sources = sign_modes.filter("flipped")
        if not flipped_sources.isEmpty():
            history = touched_by(flipped_sources, store.read("shares"))
            deltas.append(
                _weight_contributions(history, flipped_sources, "old_mode", -1)
            )
            deltas.append(
                _weight_contributions(history, flipped_sources, "sign_mode", 1)
            )
        report = (
            union_by_name([store.read("report", like=deltas[0]), *deltas])
            .groupBy(_MONTHLY_KEYS)
            .agg(
                F.sum("expenses").alias("expenses"),
                F.sum("total_amount").cast(MONEY_TOTAL).alias("total_amount"),
            )
        )
        transaction.overwrite("report", report.filter(col("expenses") > 0))

    def _shares(self, batch: DataFrame) -> DataFrame:
        categorized = self._rulebook.categorize(
            filter_valid_dates(explode_expenses_by_sign_mode(batch))
        )
        return (
            categorized.withColumn("month", month_key("posted_date"))
            .groupBy(PARTITION_COLUMN, *SOURCE_KEYS, "sign_mode", *_MONTHLY_KEYS)
            .agg(
                count("*").alias("expenses"),
                F.sum("signed_amount").alias("total_amount"),
            )
        )


def update_sign_counts(
    batch: DataFrame, store: TableStore, transaction: StoreTransaction
) -> DataFrame:
    """Add a bucketed batch to the stored sign counts and return its sources with their ``sign_mode``.

    ``flipped`` is true if a source's earlier rows were processed under a different spending mode,
    given in ``old_mode``. Counts never decrease, so the maximum stored values are the current ones.
    """
    batch_counts = signs.infer_sign_modes(
        batch, F.max(PARTITION_COLUMN).alias(PARTITION_COLUMN)
    )
    previous_counts = (
        touched_by(batch, store.read("votes", like=batch_counts))
        .groupBy(*SOURCE_KEYS)
        .agg(*(F.max(name).alias(name) for name in signs.SIGN_COUNT_COLUMNS))
        .select(
            *SOURCE_KEYS,
            struct(*signs.SIGN_COUNT_COLUMNS).alias("old"),
            signs.sign_mode().alias("old_mode"),
        )
    )
    running_counts = {
        name: col(name) + coalesce(f"old.{name}", lit(0))
        for name in signs.SIGN_COUNT_COLUMNS
    }
    had_expenses = coalesce(col("old_mode").isin(*signs.SPENDING_MODES), lit(False))
    sign_modes = (
        batch_counts.join(previous_counts, list(SOURCE_KEYS), "left")
        .withColumns(running_counts)
        .withColumn("sign_mode", signs.sign_mode())
        .withColumn("flipped", had_expenses & (col("old_mode") != col("sign_mode")))
    )
    return transaction.append("votes", sign_modes.drop("old"))


def _weight_contributions(
    contributions: DataFrame, sign_modes: DataFrame, mode: str, weight: int
) -> DataFrame:
    """Return each source's contributions for the sign mode in column ``mode``, scaled by ``weight``."""
    source_modes = sign_modes.select(*SOURCE_KEYS, col(mode).alias("sign_mode"))
    metrics = (
        (col(name) * weight).alias(name) for name in ("expenses", "total_amount")
    )
    return salted_join(
        contributions, source_modes, source_modes.columns, _MONTHLY_KEYS, "left_semi"
    ).select(*_MONTHLY_KEYS, *metrics)
