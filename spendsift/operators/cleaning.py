"""Row-level cleaning of statement columns. None of these transformations shuffle."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, col, lit, nullif

from spendsift.functions.dates import parse_date
from spendsift.functions.money import parse_money
from spendsift.functions.text import (
    all_missing,
    collapse_spaces,
    is_missing,
    present,
    trim,
)
from spendsift.schema import CELL_COLUMNS, DATE_COLUMNS, MONEY_COLUMNS

# Columns that may contain the bank's own label, in order of precedence.
LABEL_SOURCE_COLUMNS = ("bank_label", "category", "txn_type")


def drop_blank_rows(df: DataFrame, columns: Sequence[str] = CELL_COLUMNS) -> DataFrame:
    """Drop rows in which all of ``columns`` are missing."""
    return df.filter(~all_missing(columns))


def clean_text(
    df: DataFrame, label_columns: Sequence[str] = LABEL_SOURCE_COLUMNS
) -> DataFrame:
    """Trim the text columns and coalesce the bank's label columns into ``existing_category``.

    ``description`` keeps its internal whitespace for keyword matching and is empty if missing.
    ``description_clean`` has its whitespace collapsed and is the grouping key for reports.
    """
    available_columns = [name for name in label_columns if name in df.columns]
    first_label = coalesce(*map(present, available_columns), lit(""))
    cleaned_columns = {
        "description": trim(coalesce(present("description"), lit(""))),
        "existing_category": nullif(trim(first_label), lit("")),
    }
    if "memo" in df.columns:
        cleaned_columns["memo"] = trim(present("memo"))
    return (
        df.withColumns(cleaned_columns)
        .withColumn("description_clean", collapse_spaces("description"))
        .drop(*available_columns)
    )


def with_parsed_amounts(df: DataFrame) -> DataFrame:
    """Parse each money column into a new ``<column>_value`` column."""
    return df.withColumns(
        {f"{column}_value": parse_money(column) for column in MONEY_COLUMNS}
    )


def with_parsed_dates(df: DataFrame) -> DataFrame:
    """Parse the date columns in place, keeping each raw string as ``<column>_text``."""
    date_columns = [column for column in DATE_COLUMNS if column in df.columns]
    raw_columns = {f"{column}_text": col(column) for column in date_columns}
    return df.withColumns(
        raw_columns | {column: parse_date(column) for column in date_columns}
    )


def count_invalid_amounts() -> Column:
    """Count a row's non-missing amounts that failed to parse. Requires ``with_parsed_amounts``."""
    return sum(
        _parse_failure_flag(column, f"{column}_value") for column in MONEY_COLUMNS
    )


def count_invalid_dates() -> Column:
    """Count a row's non-missing dates that failed to parse. Requires ``with_parsed_dates``."""
    return sum(_parse_failure_flag(f"{column}_text", column) for column in DATE_COLUMNS)


def _parse_failure_flag(raw_col: str, parsed_col: str) -> Column:
    return (col(parsed_col).isNull() & ~is_missing(raw_col)).cast("int")
