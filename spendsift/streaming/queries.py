"""Queries that backfill each streaming job from a dataset directory, restarting between batches.

A job writes its checkpoint and tables to ``output_dir``, which defaults to a scratch directory.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from spendsift.dataset import Dataset
from spendsift.functions.money import cast_decimals_to_double
from spendsift.schema import POSITION_KEYS, SOURCE_KEYS
from spendsift.streaming.feeds import backfill
from spendsift.streaming.files import StatementFileStream
from spendsift.streaming.ledgers import ExpenseLedgerStream, MonthlyTotalsStream
from spendsift.streaming.monitors import (
    LoadQualityStream,
    NewMerchantStream,
    ReexportStream,
)
from spendsift.workspace import create_scratch_dir

_LABELLED_AMOUNT_COLUMNS = ("signed_amount", "category", "category_group")


def stream_statement_files(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Ingest each statement file exactly once as it arrives and return the stored expenses."""
    dataset = Dataset(spark, data_dir)
    job = StatementFileStream(
        spark, output_dir or create_scratch_dir(spark, "stream"), dataset.rulebook
    )
    expenses = backfill(job, dataset.table("statement_files"), "modified_at")
    return cast_decimals_to_double(
        expenses.select(
            *POSITION_KEYS,
            "posted_date",
            "description_clean",
            *_LABELLED_AMOUNT_COLUMNS,
        )
    )


def stream_expense_ledger(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Build a ledger of categorized expenses, corrected when later rows change a sign mode."""
    dataset = Dataset(spark, data_dir)
    job = ExpenseLedgerStream(
        spark, output_dir or create_scratch_dir(spark, "stream"), dataset.rulebook
    )
    ledger = backfill(job, dataset.rows, "loaded_at")
    return cast_decimals_to_double(
        ledger.select("row_id", *SOURCE_KEYS, "sign_mode", *_LABELLED_AMOUNT_COLUMNS)
    )


def stream_monthly_totals(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Compute monthly totals by category group, including statements that arrive months late."""
    dataset = Dataset(spark, data_dir)
    job = MonthlyTotalsStream(
        spark, output_dir or create_scratch_dir(spark, "stream"), dataset.rulebook
    )
    return cast_decimals_to_double(backfill(job, dataset.rows, "loaded_at"))


def stream_reexport_upsert(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Upsert each statement's latest export from a feed with duplicates and out-of-order versions."""
    job = ReexportStream(spark, output_dir or create_scratch_dir(spark, "stream"))
    reexports = Dataset(spark, data_dir).table("reexport_rows")
    return cast_decimals_to_double(backfill(job, reexports, "loaded_at"))


def stream_load_quality(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Report daily counts of ingested rows, invalid amounts and dates, and rule coverage."""
    dataset = Dataset(spark, data_dir)
    job_dir = output_dir or create_scratch_dir(spark, "stream")
    return backfill(
        LoadQualityStream(spark, job_dir, dataset.rulebook.keywords),
        dataset.rows,
        "loaded_at",
    )


def stream_new_merchants(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Return the merchants that match no keyword rule, with the time each was first seen."""
    dataset = Dataset(spark, data_dir)
    job_dir = output_dir or create_scratch_dir(spark, "stream")
    return backfill(
        NewMerchantStream(spark, job_dir, dataset.rulebook.keywords),
        dataset.rows,
        "loaded_at",
    )
