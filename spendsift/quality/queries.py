"""Queries that run the data quality checks on a dataset folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from spendsift.dataset import Dataset
from spendsift.functions.money import cast_decimals_to_double
from spendsift.quality import changes, repeats, statements, validation
from spendsift.schema import POSITION_KEYS, SOURCE_KEYS
from spendsift.sources.statements import profile_files, resolve_roles
from spendsift.workspace import create_scratch_dir


def quarantine_bad_rows(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Split raw rows into accepted and quarantine tables, and return the quarantined rows."""
    target_dir = output_dir or create_scratch_dir(spark, "validation")
    _, quarantined_df = validation.quarantine_invalid_rows(
        Dataset(spark, data_dir).rows, target_dir
    )
    return quarantined_df.select("row_id", *POSITION_KEYS, "reasons")


def source_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return row counts by outcome for each statement file."""
    return cast_decimals_to_double(
        statements.reconcile_sources(Dataset(spark, data_dir).rows)
    )


def doubtful_sign_votes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return statement files with a likely wrong or unstable sign mode, and the affected spend."""
    return cast_decimals_to_double(
        statements.find_ambiguous_sign_modes(Dataset(spark, data_dir).rows)
    )


def day_first_sources(spark: SparkSession, data_dir: str) -> DataFrame:
    """Infer each statement file's date order. Ambiguous dates in day-first files are misparsed."""
    return statements.infer_date_orders(Dataset(spark, data_dir).rows)


def day_first_corrections(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return expenses assigned to the wrong month because their file uses day-first dates."""
    corrections_df = statements.find_day_first_corrections(
        Dataset(spark, data_dir).rows
    )
    return cast_decimals_to_double(
        corrections_df.select(
            "row_id", *SOURCE_KEYS, "posted_date", "corrected_date", "signed_amount"
        )
    )


def statement_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return months in which an account has no transactions, which suggest missing statements."""
    return statements.find_gaps(Dataset(spark, data_dir).rows)


def drop_overlap_repeats(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Deduplicate expenses across overlapping exports, writing duplicates to a new audit table."""
    expenses_df = Dataset(spark, data_dir).expenses.select(
        "row_id", *SOURCE_KEYS, "posted_date", "description_clean", "signed_amount"
    )
    deduplicated_df, duplicates_df = repeats.drop_overlap_repeats(expenses_df)
    target_dir = output_dir or create_scratch_dir(spark, "overlaps")
    duplicates_df.write.parquet(f"{target_dir}/dropped_expenses")
    return cast_decimals_to_double(deduplicated_df)


def statement_overlap_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group statement files that share transactions, directly or transitively."""
    return repeats.find_overlap_groups(Dataset(spark, data_dir).expenses)


def duplicate_statement_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return statement files saved more than once under different paths."""
    return repeats.find_duplicate_files(
        Dataset(spark, data_dir).table("statement_files")
    )


def reexport_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return expenses that a bank added, removed or changed when it re-exported a statement."""
    dataset = Dataset(spark, data_dir)
    return cast_decimals_to_double(
        changes.reexport_changes(dataset.rows, dataset.table("reexport_rows"))
    )


def layout_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the statement files in which a bank changed its export layout."""
    files_df = Dataset(spark, data_dir).table("statement_files")
    return changes.detect_layout_changes(resolve_roles(profile_files(files_df)))
