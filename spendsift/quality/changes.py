"""Change detection for re-exported statement content and bank export layouts."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array,
    array_compact,
    array_except,
    col,
    count_if,
    lit,
    size,
    when,
)

from spendsift.functions.paths import folder_of
from spendsift.operators.expenses import find_expenses
from spendsift.operators.exports import get_latest_exports
from spendsift.operators.ordering import with_previous
from spendsift.operators.skew import salted_join
from spendsift.schema import MONEY_COLUMNS, POSITION_KEYS, SOURCE_KEYS
from spendsift.sources.layouts import KEY_ROLES
from spendsift.workspace import materialize, run_concurrently


def reexport_changes(raw_df: DataFrame, reexports_df: DataFrame) -> DataFrame:
    """Return expenses whose count differs between a source's stored rows and its latest export.

    The sign mode is inferred separately for each side and parsed values are compared, so
    differences in formatting or row order alone are ignored.
    """
    required_columns = [*POSITION_KEYS, "posted_date", "description", *MONEY_COLUMNS]
    reexported_sources_df = reexports_df.select(*SOURCE_KEYS).distinct()
    old_rows_df, new_rows_df = run_concurrently(
        raw_df.sparkSession,
        lambda: materialize(
            salted_join(
                raw_df.select(required_columns),
                reexported_sources_df,
                SOURCE_KEYS,
                ["source_row"],
                "left_semi",
            )
        ),
        lambda: materialize(get_latest_exports(reexports_df).select(required_columns)),
    )
    old_expenses_df = find_expenses(old_rows_df).withColumn("is_new", lit(False))
    new_expenses_df = find_expenses(new_rows_df).withColumn("is_new", lit(True))
    return (
        old_expenses_df.unionByName(new_expenses_df)
        .groupBy(*SOURCE_KEYS, "posted_date", "description_clean", "signed_amount")
        .agg(
            count_if(~col("is_new")).alias("old_count"),
            count_if("is_new").alias("new_count"),
        )
        .filter(col("old_count") != col("new_count"))
    )


def detect_layout_changes(roles_df: DataFrame) -> DataFrame:
    """Return files from ``resolve_roles`` whose layout differs from the folder's previous file."""
    resolved_roles = (
        when(col(f"{role}_column").isNotNull(), role) for role in KEY_ROLES
    )
    files_df = roles_df.select(
        folder_of("file_path").alias("folder"),
        "modified_at",
        "file_path",
        "delimiter",
        "header_names",
        array_compact(array(*resolved_roles)).alias("roles"),
    )
    layout_columns = ["file_path", "delimiter", "header_names", "roles"]
    comparison_df = with_previous(
        files_df, layout_columns, ["modified_at", "file_path"], ["folder"]
    ).select(
        "file_path",
        col("previous.file_path").alias("previous_path"),
        col("previous.header_names").alias("old_header"),
        col("header_names").alias("new_header"),
        (col("previous.delimiter") != col("delimiter")).alias("delimiter_changed"),
        (size(array_except("previous.roles", "roles")) > 0).alias("role_lost"),
    )
    return comparison_df.filter(
        col("delimiter_changed") | (col("old_header") != col("new_header"))
    )
