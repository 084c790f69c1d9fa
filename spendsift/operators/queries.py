"""Queries that expose each transformation step from raw cells to expenses."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from spendsift.dataset import Dataset
from spendsift.functions.money import cast_decimals_to_double
from spendsift.operators import cleaning, signs
from spendsift.operators.expenses import find_numbered_expenses
from spendsift.schema import DATE_COLUMNS, SOURCE_KEYS


def clean_cells(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return non-blank rows with trimmed text and the bank-provided category."""
    rows = cleaning.clean_text(cleaning.drop_blank_rows(Dataset(spark, data_dir).rows))
    return rows.select(
        "row_id", "description", "description_clean", "memo", "existing_category"
    )


def normalize_money(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each row's parsed amounts and the number of amounts that failed to parse."""
    rows = cleaning.with_parsed_amounts(Dataset(spark, data_dir).rows)
    invalid_count = cleaning.count_invalid_amounts().alias("bad_cells")
    return cast_decimals_to_double(
        rows.select(
            "row_id", "debit_value", "credit_value", "amount_value", invalid_count
        )
    )


def normalize_dates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each row's parsed dates and the number of dates that failed to parse."""
    rows = cleaning.with_parsed_dates(Dataset(spark, data_dir).rows)
    return rows.select(
        "row_id", *DATE_COLUMNS, cleaning.count_invalid_dates().alias("bad_cells")
    )


def sign_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each statement file's sign convention and the counts used to infer it."""
    return signs.infer_sign_modes(Dataset(spark, data_dir).rows)


def expense_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the expenses from all files, with normalized signs and a 0-based row index."""
    expenses_df = find_numbered_expenses(Dataset(spark, data_dir).rows)
    return cast_decimals_to_double(
        expenses_df.select(
            "row_id",
            "row_index",
            *SOURCE_KEYS,
            "posted_date",
            "description_clean",
            "signed_amount",
        )
    )
