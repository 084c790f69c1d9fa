"""Queries that build each report from a dataset folder.

Queries that also write files take an ``output_dir``, which defaults to a scratch folder.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from spendsift.dataset import Dataset
from spendsift.functions.money import cast_decimals_to_double
from spendsift.operators import signs
from spendsift.operators.categorize import LABEL_COLUMNS, filter_by_group
from spendsift.operators.expenses import find_numbered_expenses
from spendsift.reports import audit, monthly, summaries
from spendsift.schema import SOURCE_KEYS
from spendsift.sinks.csv_reports import write_reports, write_wide_table
from spendsift.workspace import materialize, create_scratch_dir

_GROUP_LINE_COLUMNS = ("category_group", "group_slug", "line_no")


def merchant_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return spend by group, category and description, followed by a grand total row."""
    report_df = summaries.merchant_summary(Dataset(spark, data_dir).labelled).numbered()
    return cast_decimals_to_double(
        report_df.select("line_no", *summaries.SUMMARY_COLUMNS)
    )


def group_category_summaries(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write category totals to one folder per group, and return the report rows."""
    report = summaries.category_summaries(Dataset(spark, data_dir).labelled)
    target_dir = output_dir or create_scratch_dir(spark, "reports")
    report_df = report.write_and_number(f"{target_dir}/group_category_summaries")
    return cast_decimals_to_double(
        report_df.select(
            *_GROUP_LINE_COLUMNS, "category", "is_total", "count", "total_amount"
        )
    )


def group_detail_tables(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write expenses to one folder per group, and return the report rows."""
    details_df = summaries.format_detail_lines(Dataset(spark, data_dir).labelled)
    target_dir = output_dir or create_scratch_dir(spark, "reports")
    report_df = summaries.write_group_details(
        details_df, f"{target_dir}/group_detail_tables"
    )
    detail_columns = (
        name for name in summaries.DETAIL_COLUMNS if name in report_df.columns
    )
    return cast_decimals_to_double(
        report_df.select(*_GROUP_LINE_COLUMNS, "is_total", *detail_columns)
    )


def group_slice(spark: SparkSession, data_dir: str, group: str = "Trips") -> DataFrame:
    """Return all expenses in one group, for drilling down from a summary."""
    expenses_df = filter_by_group(Dataset(spark, data_dir).labelled, group)
    return cast_decimals_to_double(
        expenses_df.select(
            "row_id",
            *SOURCE_KEYS,
            "posted_date",
            "description_clean",
            "category",
            "signed_amount",
        )
    )


def group_catalog(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the groups in use, with their filename-safe slugs and category and expense counts."""
    report_df = summaries.group_catalog(Dataset(spark, data_dir).labelled).numbered()
    return report_df.select(
        "line_no",
        "category_group",
        "group_slug",
        "groups_with_slug",
        "categories",
        "expenses",
    )


def monthly_group_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return total spending per month and group, each month's largest spend first."""
    return cast_decimals_to_double(
        monthly.monthly_totals(Dataset(spark, data_dir).labelled).numbered()
    )


def monthly_group_matrix(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write the month-by-group pivot table for a spending chart, and return it in long format."""
    totals_df = materialize(
        monthly.monthly_totals(Dataset(spark, data_dir).labelled).lines
    )
    target_dir = output_dir or create_scratch_dir(spark, "reports")
    write_wide_table(
        monthly.build_spend_matrix(totals_df), f"{target_dir}/monthly_group_matrix"
    )
    return cast_decimals_to_double(monthly.build_spend_grid(totals_df))


def monthly_totals_any_date(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return monthly totals, using fallback dates for banks that provide no posted date."""
    return cast_decimals_to_double(
        monthly.monthly_totals_with_date_fallback(Dataset(spark, data_dir).labelled)
    )


def source_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each file's expense count and total, computed in the same pass as its sign mode."""
    sources_df = signs.infer_sign_modes(
        Dataset(spark, data_dir).rows, *signs.spending_aggs_by_mode()
    )
    totals_df = sources_df.select(
        *SOURCE_KEYS,
        signs.select_metric_for_mode("expenses").alias("rows"),
        (-signs.select_metric_for_mode("spend")).alias("total_amount"),
    )
    return cast_decimals_to_double(
        summaries.build_source_report(totals_df.filter(col("rows") > 0)).numbered()
    )


def yearly_spend_subtotals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return yearly spend for each account, with subtotals and shares."""
    return cast_decimals_to_double(
        summaries.yearly_subtotals(Dataset(spark, data_dir).dated_labelled)
    )


def categorize_expenses(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Return every expense with its matching rule, category and group.

    Also writes the corresponding rule matches, rule misses and rule summary reports.
    """
    dataset = Dataset(spark, data_dir)
    columns = ["row_id", "description_clean", "signed_amount", *LABEL_COLUMNS]
    categorization = audit.categorize_with_audit(
        dataset.rows, dataset.rulebook, columns
    )
    write_reports(
        categorization.audit, output_dir or create_scratch_dir(spark, "reports")
    )
    return cast_decimals_to_double(categorization.expenses.select(columns))


def rule_matches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the expenses that matched a keyword rule, with the matching keyword."""
    return audit.rule_matches(_load_numbered_expenses(spark, data_dir)).lines


def rule_misses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the expenses that matched no keyword rule, with the reason."""
    return audit.rule_misses(_load_numbered_expenses(spark, data_dir)).lines


def rule_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return match counts per rule category and the percentage of expenses the rules cover."""
    dataset = Dataset(spark, data_dir)
    return audit.rule_summary(dataset.labelled, dataset.rulebook).ordered()


def _load_numbered_expenses(spark: SparkSession, data_dir: str) -> DataFrame:
    dataset = Dataset(spark, data_dir)
    return dataset.rulebook.categorize(find_numbered_expenses(dataset.rows))
