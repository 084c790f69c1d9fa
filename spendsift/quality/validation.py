"""Validation and quarantine of raw rows with a missing or invalid amount, date or description."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, concat_ws, when

from spendsift.functions.columns import evaluate_once
from spendsift.functions.text import all_missing, is_missing, trim
from spendsift.operators import cleaning
from spendsift.schema import CELL_COLUMNS, DATE_COLUMNS, MONEY_COLUMNS
from spendsift.storage import literal


def with_rejection_reasons(raw_df: DataFrame) -> DataFrame:
    """Add ``reasons``: each raw row's failed checks, comma-separated, or an empty string if valid."""
    raw_date_columns = {name: col(f"{name}_text") for name in DATE_COLUMNS}
    parsed_df = cleaning.with_parsed_amounts(
        raw_df.withColumn("is_blank", all_missing(CELL_COLUMNS))
    )
    failure_conditions = {
        "bad_money": cleaning.count_invalid_amounts() > 0,
        "no_money": all_missing(MONEY_COLUMNS),
        "bad_date": cleaning.count_invalid_dates() > 0,
        "no_date": all_missing(raw_date_columns.values()),
        "empty_description": is_missing("description") | (trim("description") == ""),
    }
    failed_checks = concat_ws(
        ",",
        *(when(condition, reason) for reason, condition in failure_conditions.items()),
    )
    reasons = when(col("is_blank"), "blank_row").otherwise(failed_checks)
    validated_df = evaluate_once(cleaning.with_parsed_dates(parsed_df), reasons=reasons)
    return validated_df.withColumns(raw_date_columns).select(*raw_df.columns, "reasons")


def quarantine_invalid_rows(
    raw_df: DataFrame, output_dir: str
) -> tuple[DataFrame, DataFrame]:
    """Write each row to the accepted or the quarantine table, and return both tables.

    Both are written in one pass, as the partitions ``verdict=accepted`` and
    ``verdict=quarantined`` of ``output_dir/checked_rows``, which must not exist yet.
    """
    verdict = when(col("reasons") == "", "accepted").otherwise("quarantined")
    validated_df = with_rejection_reasons(raw_df).withColumn("verdict", verdict)
    path = f"{output_dir}/checked_rows"
    validated_df.write.partitionBy("verdict").parquet(path)
    stored_df = raw_df.sparkSession.read.schema(validated_df.schema).parquet(
        literal(path)
    )
    accepted_df = stored_df.filter(col("verdict") == "accepted").drop(
        "verdict", "reasons"
    )
    return accepted_df, stored_df.filter(col("verdict") == "quarantined").drop(
        "verdict"
    )
