"""Spending by month and group, in long and wide format."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_position,
    asc_nulls_last,
    coalesce,
    col,
    collect_list,
    collect_set,
    count,
    count_if,
    explode,
    lit,
    map_from_entries,
    struct,
    try_element_at,
)

from spendsift.functions.columns import text_array
from spendsift.functions.dates import month_key
from spendsift.functions.money import total
from spendsift.operators.expenses import filter_valid_dates
from spendsift.sinks.csv_reports import Report

UNDATED = "undated"


def monthly_totals(
    categorized_df: DataFrame, date_column: str = "posted_date"
) -> Report:
    """Report totals by month and group, each month's largest spend first. Excludes undated rows."""
    totals_df = (
        filter_valid_dates(categorized_df, date_column)
        .groupBy(month_key(date_column).alias("month"), "category_group")
        .agg(total("signed_amount").alias("total_amount"))
    )
    sort_keys = [
        "month",
        F.abs("total_amount").desc(),
        asc_nulls_last("category_group"),
    ]
    return Report(totals_df, sort_keys)


def monthly_totals_with_date_fallback(categorized_df: DataFrame) -> DataFrame:
    """Return monthly totals, falling back to the transaction date, entry date, then ``undated``."""
    effective_date = coalesce("posted_date", "transaction_date", "entry_date")
    uses_fallback = col("posted_date").isNull() & col("date").isNotNull()
    return (
        categorized_df.withColumn("date", effective_date)
        .groupBy(
            coalesce(month_key("date"), lit(UNDATED)).alias("month"), "category_group"
        )
        .agg(
            count("*").alias("expenses"),
            count_if(uses_fallback).alias("fallback_expenses"),
            F.sum("signed_amount").alias("total_amount"),
        )
    )


def build_spend_grid(totals_df: DataFrame) -> DataFrame:
    """Return the absolute ``spend`` for every month and group combination, filling gaps with 0.

    The number of months is bounded, so each group's totals can safely be collected into one map.
    """
    months = totals_df.agg(collect_set("month")).scalar()
    spend_by_month = map_from_entries(
        collect_list(struct("month", F.abs("total_amount")))
    )
    group_spend_df = totals_df.groupBy("category_group").agg(
        spend_by_month.alias("spends")
    )
    return group_spend_df.withColumn("month", explode(months)).select(
        "month",
        "category_group",
        coalesce(try_element_at("spends", "month"), lit(0)).alias("spend"),
    )


def build_spend_matrix(totals_df: DataFrame) -> DataFrame:
    """Pivot the monthly totals for charting, with one row per month and one column per group."""
    group_names_df = totals_df.select("category_group").dropna().distinct()
    groups = sorted(name for (name,) in group_names_df.collect())
    # Pivot on position to avoid column name collisions between groups that differ only in case.
    group_position = array_position(text_array(groups), col("category_group"))
    pivoted_df = (
        totals_df.withColumn("place", group_position)
        .groupBy("month")
        .pivot("place", list(range(1, len(groups) + 1)))
        .agg(F.sum(F.abs("total_amount")))
    )
    return pivoted_df.fillna(0).toDF("month", *groups)
