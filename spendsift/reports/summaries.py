"""Summary and detail reports for labelled expenses, each ending in a flagged total row.

Totals are negative, so sorting them in descending order lists the smallest spend first.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_last,
    col,
    count,
    countDistinct,
    desc,
    grouping,
    lit,
    trunc,
    when,
    year,
)

from spendsift.functions.columns import ColumnOrName, quoted
from spendsift.functions.money import MONEY_TOTAL, share, total
from spendsift.functions.text import present, slug, trim
from spendsift.operators.ordering import SortedRows
from spendsift.schema import POSITION_KEYS, SOURCE_KEYS
from spendsift.sinks.csv_reports import Report

# Sentinel labels for total rows.
ALL_LABEL = "__ALL__"
TOTAL_LABEL = "__TOTAL__"
GROUP_TOTAL_LABEL = "__GROUP_TOTAL__"
GROUP_SUBTOTAL_LABEL = "__GROUP_SUBTOTAL__"

SUMMARY_COLUMNS = (
    "category_group",
    "category",
    "description",
    "is_total",
    "count",
    "total_amount",
)

# Columns included in a detail report when present in the input. Credit is always excluded.
DETAIL_COLUMNS = (
    "posted_date",
    "transaction_date",
    "entry_date",
    "description",
    "details",
    "payee",
    "memo",
    "debit",
    "amount",
    "signed_amount",
    "category",
    "source_file",
    "source_dir",
)

# Skipping the shuffle for smaller groups, or for more groups, would produce too many small files.
MIN_LINES_IN_PLACE = 10_000
MAX_PRESORTED_GROUPS = 32

_GROUP_SECTION_COLUMNS = ("group_slug", "category_group")


def merchant_summary(
    labelled_df: DataFrame, levels: Sequence[str] = ("category_group", "category")
) -> Report:
    """Build the master summary: count and total by ``levels`` and description, plus a grand total.

    Pass ``levels=("category",)`` to get a flat summary for rows that have no group.
    """
    summary_df = _aggregate_by_description(labelled_df, levels)
    labels = {**dict.fromkeys(levels, ALL_LABEL), "description": TOTAL_LABEL}
    return Report(
        append_totals(summary_df, _sum_totals(summary_df), labels),
        summary_sort_order(levels),
    )


def folder_summaries(labelled_df: DataFrame, source_df: DataFrame) -> Report:
    """Build a master summary for each folder in ``source_df``, including those with no expenses."""
    levels = ("category_group", "category")
    summary_df = _aggregate_by_description(labelled_df, ("source_dir", *levels))
    all_folders_df = summary_df.unionByName(
        source_df.select("source_dir"), allowMissingColumns=True
    )
    labels = {**dict.fromkeys(levels, ALL_LABEL), "description": TOTAL_LABEL}
    report_df = append_totals(
        summary_df, _sum_totals(all_folders_df, "source_dir"), labels
    )
    return Report(report_df, summary_sort_order(levels), sections=["source_dir"])


def aggregate_expenses(labelled_df: DataFrame) -> DataFrame:
    """Pre-aggregate expenses by label columns and month, with the row count in ``tallied``.

    The result is small and yields the same category, monthly and rule metrics as the input.
    """
    label_columns = ("category_group", "category", "matched_category")
    return labelled_df.groupBy(
        *(name for name in label_columns if name in labelled_df.columns),
        trunc("posted_date", "month").alias("posted_date"),
    ).agg(count("*").alias("tallied"), F.sum("signed_amount").alias("signed_amount"))


def expense_count(labelled_df: DataFrame) -> Column:
    """Return an aggregate that counts expenses in raw rows or ``aggregate_expenses`` output."""
    return total("tallied") if "tallied" in labelled_df.columns else count("*")


def category_summaries(labelled_df: DataFrame) -> Report:
    """Report each group's count and total by category, followed by a subtotal."""
    summary_df = (
        labelled_df.groupBy("category_group", "category")
        .agg(
            expense_count(labelled_df).alias("count"),
            total("signed_amount").alias("total_amount"),
        )
        .filter(col("category_group").isNotNull())
    )
    report_df = append_totals(
        summary_df,
        _sum_totals(summary_df, "category_group"),
        {"category": GROUP_SUBTOTAL_LABEL},
    )
    sort_order = ["is_total", desc("total_amount"), asc_nulls_last("category")]
    return Report(_with_slug(report_df), sort_order, _GROUP_SECTION_COLUMNS)


def format_detail_lines(labelled_df: DataFrame) -> DataFrame:
    """Clean up the values of labelled expenses for a detail report.

    Rows from raw exports show each value only under its original column name, so a file with just
    a ``Payee`` column has a null ``description`` in the report.
    """
    columns_to_trim = ("details", "payee", "debit", "amount")
    exprs = {
        name: trim(present(name))
        for name in columns_to_trim
        if name in labelled_df.columns
    }
    if "under_own_name" in labelled_df.columns:
        for role in labelled_df.schema["under_own_name"].dataType.names:
            exprs[role] = when(col("under_own_name")[role], exprs.get(role, col(role)))
    return labelled_df.withColumns(exprs)


def build_group_details(
    details_df: DataFrame,
    aggregated_df: DataFrame,
    columns: Sequence[str] = DETAIL_COLUMNS,
    order_by: Sequence[str] = POSITION_KEYS,
    label_column: str | None = "description",
) -> Report:
    """Report each group's expenses in input order, followed by its total from ``aggregated_df``."""
    amount = total("signed_amount").cast(MONEY_TOTAL).alias("signed_amount")
    totals_df = (
        aggregated_df.dropna(subset="category_group")
        .groupBy("category_group")
        .agg(amount)
    )
    labels = {label_column: GROUP_TOTAL_LABEL} if label_column else {}
    report_df = append_totals(
        _select_detail_rows(details_df, columns, order_by), totals_df, labels
    )
    return Report(
        _with_slug(report_df), ["is_total", *order_by], _GROUP_SECTION_COLUMNS
    )


def presorted_details_condition(aggregated_df: DataFrame) -> Column:
    """Return the ``Report.in_place`` predicate for ``build_group_details`` on presorted input.

    Matching rows skip the shuffle. They are the expenses of the largest groups that do not share
    an output folder with another group.
    """
    slug_stats_df = (
        _with_slug(aggregated_df.dropna(subset="category_group"))
        .groupBy("group_slug")
        .agg(
            F.min("category_group").alias("first"),
            F.max("category_group").alias("last"),
            expense_count(aggregated_df).alias("lines"),
        )
    )
    eligible_df = slug_stats_df.filter(
        (col("first") == col("last")) & (col("lines") >= MIN_LINES_IN_PLACE)
    )
    top_groups = (
        eligible_df.orderBy(desc("lines"), "first")
        .select("first")
        .take(MAX_PRESORTED_GROUPS)
    )
    return ~col("is_total") & col("category_group").isin(
        [name for (name,) in top_groups]
    )


def write_group_details(details_df: DataFrame, path: str) -> DataFrame:
    """Write the group detail report and return its numbered rows, using a single sort for both."""
    body_df = _with_slug(
        _select_detail_rows(details_df, DETAIL_COLUMNS, POSITION_KEYS)
    ).withColumns(
        {
            "signed_amount": col("signed_amount").cast(MONEY_TOTAL),
            "is_total": lit(False),
        }
    )
    total_exprs = {
        "description": lit(GROUP_TOTAL_LABEL),
        "signed_amount": total("signed_amount"),
        "is_total": lit(True),
    }
    sorted_df, numbered_df = SortedRows(
        body_df, POSITION_KEYS, _GROUP_SECTION_COLUMNS
    ).with_closing_rows(total_exprs)
    Report(
        sorted_df, ["is_total", *POSITION_KEYS], _GROUP_SECTION_COLUMNS
    ).write_sorted(path)
    return numbered_df


def group_catalog(labelled_df: DataFrame) -> Report:
    """List the groups in use and their slugs. Groups with the same slug share an output folder."""
    groups_df = labelled_df.groupBy("category_group").agg(
        countDistinct("category").alias("categories"), count("*").alias("expenses")
    )
    groups_per_slug = count("*").over(Window.partitionBy("group_slug"))
    return Report(
        _with_slug(groups_df).withColumn("groups_with_slug", groups_per_slug),
        ["category_group"],
    )


def source_totals(expenses_df: DataFrame) -> Report:
    """Report the count and total for each statement file that has expenses."""
    totals_df = expenses_df.groupBy(*SOURCE_KEYS).agg(
        count("*").alias("rows"), F.sum("signed_amount").alias("total_amount")
    )
    return build_source_report(totals_df)


def build_source_report(totals_df: DataFrame) -> Report:
    """Report per-file ``rows`` and ``total_amount``, sorted by folder and descending row count."""
    return Report(totals_df, ["source_dir", desc("rows"), "source_file"])


def yearly_subtotals(labelled_df: DataFrame) -> DataFrame:
    """Roll up each account's yearly spend on dated expenses by category, by group and overall."""
    account_year_keys = ["source_dir", "year"]
    keys = [*account_year_keys, "category_group", "category"]
    level = (
        when(grouping("category_group") == 1, "year")
        .when(grouping("category") == 1, "group")
        .otherwise("category")
    )
    by_category_df = (
        labelled_df.withColumn("year", year("posted_date"))
        .groupBy(*keys)
        .agg(count("*").alias("expenses"), F.sum("spend").alias("spend"))
    )
    subtotals_df = by_category_df.groupingSets([keys, keys[:3], keys[:2]], *keys).agg(
        level.alias("level"),
        F.sum("expenses").alias("expenses"),
        F.sum("spend").alias("spend"),
    )
    yearly_spend = F.max("spend").over(Window.partitionBy(*account_year_keys))
    return subtotals_df.select(
        *account_year_keys,
        "level",
        "category_group",
        "category",
        "expenses",
        "spend",
        share("spend", yearly_spend).alias("share"),
    )


def summary_sort_order(levels: Sequence[str]) -> list[ColumnOrName]:
    """Return a summary's sort keys: ``levels``, total and description, with the total row last."""
    level_sort_keys = map(asc_nulls_last, levels)
    return [
        "is_total",
        *level_sort_keys,
        desc("total_amount"),
        asc_nulls_last("description"),
    ]


def append_totals(
    body_df: DataFrame, totals_df: DataFrame, labels: Mapping[str, str]
) -> DataFrame:
    """Append total rows with ``labels`` and ``is_total`` set, and nulls in any missing columns."""
    marker_columns = {
        name: lit(value) for name, value in {**labels, "is_total": True}.items()
    }
    return body_df.withColumn("is_total", lit(False)).unionByName(
        totals_df.withColumns(marker_columns), allowMissingColumns=True
    )


def _select_detail_rows(
    df: DataFrame, columns: Sequence[str], order_by: Sequence[str]
) -> DataFrame:
    output_columns = [name for name in columns if name in df.columns]
    output_columns = dict.fromkeys(
        [*output_columns, "signed_amount", "category_group", *order_by]
    )
    return df.filter(col("category_group").isNotNull()).select(
        *map(quoted, output_columns)
    )


def _aggregate_by_description(
    labelled_df: DataFrame, levels: Sequence[str]
) -> DataFrame:
    return labelled_df.groupBy(
        *levels, col("description_clean").alias("description")
    ).agg(
        count("description_clean").alias("count"),
        total("signed_amount").alias("total_amount"),
    )


def _sum_totals(df: DataFrame, *keys: str) -> DataFrame:
    return df.groupBy(*keys).agg(
        *(total(name).alias(name) for name in ("count", "total_amount"))
    )


def _with_slug(df: DataFrame) -> DataFrame:
    return df.withColumn("group_slug", slug("category_group"))
