"""File-level and account-level quality checks. Rows are pre-aggregated before any shuffle."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, lead, make_date, when, year

from spendsift.functions.dates import (
    extract_day_month_parts,
    month_index_to_key,
    month_index,
)
from spendsift.functions.text import all_missing
from spendsift.operators import signs
from spendsift.operators.cleaning import count_invalid_amounts, with_parsed_dates
from spendsift.operators.expenses import filter_valid_dates, find_expenses
from spendsift.operators.skew import salted_join
from spendsift.schema import CELL_COLUMNS, MONEY_COLUMNS, SOURCE_KEYS
from spendsift.workspace import materialize


def reconcile_sources(raw_df: DataFrame) -> DataFrame:
    """Return each source's row counts by outcome and the undated spend that monthly reports omit."""
    has_invalid_amount = count_invalid_amounts() > 0
    agg_exprs = [
        count("*").alias("rows_read"),
        count_if(all_missing(MONEY_COLUMNS)).alias("without_money"),
        count_if("is_blank").alias("blank_rows"),
        count_if(has_invalid_amount).alias("with_bad_money"),
        *signs.spending_aggs_by_mode(),
    ]
    for mode, amount in signs.signed_amounts_by_mode().items():
        undated_spend = when((amount < 0) & col("posted_date").isNull(), -amount)
        agg_exprs.append(F.sum(undated_spend).alias(f"undated_{mode}"))
        agg_exprs.append(
            count_if((amount < 0) & has_invalid_amount).alias(f"bad_expenses_{mode}")
        )

    expense_count = signs.select_metric_for_mode("expenses")
    invalid_amount_count = col("with_bad_money") - signs.select_metric_for_mode(
        "bad_expenses"
    )
    other_count = (
        col("rows_read") - expense_count - col("without_money") - invalid_amount_count
    )
    return signs.infer_sign_modes(
        with_parsed_dates(raw_df.withColumn("is_blank", all_missing(CELL_COLUMNS))),
        *agg_exprs,
    ).select(
        *SOURCE_KEYS,
        "sign_mode",
        "rows_read",
        expense_count.alias("expenses"),
        "blank_rows",
        (col("without_money") - col("blank_rows")).alias("no_money_rows"),
        invalid_amount_count.alias("bad_money_rows"),
        other_count.alias("other_rows"),
        signs.select_metric_for_mode("spend").alias("spend"),
        signs.select_metric_for_mode("undated").alias("undated_spend"),
    )


def find_ambiguous_sign_modes(raw_df: DataFrame) -> DataFrame:
    """Return sources whose sign mode differs from their folder's or could flip with one refund."""
    mode = col("sign_mode")
    negative_count = col("negatives")
    opposite_mode = when(
        mode == signs.AMOUNT_NEGATIVE, signs.AMOUNT_POSITIVE
    ).otherwise(signs.AMOUNT_NEGATIVE)
    sign_modes_df = signs.infer_sign_modes(raw_df, *signs.spending_aggs_by_mode())
    sources_df = materialize(
        sign_modes_df.filter(mode.isin(signs.AMOUNT_NEGATIVE, signs.AMOUNT_POSITIVE))
    )
    folder_modes_df = sources_df.groupBy("source_dir").agg(
        signs.infer_amount_mode(F.sum("negatives"), F.sum("positives")).alias(
            "folder_mode"
        )
    )
    mode_plus_one, mode_minus_one = (
        signs.infer_amount_mode(negative_count + delta, "positives")
        for delta in (1, -1)
    )
    comparison_df = salted_join(
        sources_df, folder_modes_df, ["source_dir"], ["source_file"]
    ).select(
        *SOURCE_KEYS,
        "sign_mode",
        "folder_mode",
        (mode_plus_one != mode_minus_one).alias("fragile"),
        signs.select_metric_for_mode("spend").alias("spend"),
        signs.select_metric_for_mode("spend", opposite_mode).alias("flipped_spend"),
    )
    return comparison_df.filter(col("fragile") | (mode != col("folder_mode")))


def infer_date_orders(raw_df: DataFrame) -> DataFrame:
    """Infer the day/month order of each source with numeric posted dates, with supporting counts."""
    first, second = col("first"), col("second")
    date_parts = dict(
        zip(("first", "second"), extract_day_month_parts("posted_date_text"))
    )
    counts_df = (
        filter_valid_dates(with_parsed_dates(raw_df))
        .withColumns(date_parts)
        .groupBy(*SOURCE_KEYS)
        .agg(
            count(first).alias("numeric_rows"),
            count_if(first > 12).alias("day_first_rows"),
            count_if(second > 12).alias("month_first_rows"),
            count_if((first != second) & (first <= 12) & (second <= 12)).alias(
                "ambiguous_rows"
            ),
        )
    )
    has_day_first = col("day_first_rows") > 0
    has_month_first = col("month_first_rows") > 0
    date_order = (
        when(has_day_first & has_month_first, "mixed")
        .when(has_day_first, "day_first")
        .when(has_month_first, "month_first")
        .otherwise("undecided")
    )
    numeric_sources_df = counts_df.filter(col("numeric_rows") > 0).drop("numeric_rows")
    return numeric_sources_df.withColumn("date_order", date_order)


def find_day_first_corrections(raw_df: DataFrame) -> DataFrame:
    """Return expenses from day-first sources parsed as month-first, with ``corrected_date``."""
    day_first_sources_df = (
        infer_date_orders(raw_df)
        .filter(col("date_order") == "day_first")
        .select(*SOURCE_KEYS)
    )
    day_first_rows_df = materialize(
        salted_join(
            raw_df, day_first_sources_df, SOURCE_KEYS, ["source_row"], "left_semi"
        )
    )
    day, month = extract_day_month_parts("posted_date_text")
    was_swapped = (day == F.month("posted_date")) & (day != month)
    corrected_date = when(was_swapped, make_date(year("posted_date"), month, day))
    expenses_df = filter_valid_dates(find_expenses(day_first_rows_df)).withColumn(
        "corrected_date", corrected_date
    )
    return filter_valid_dates(expenses_df, "corrected_date")


def find_gaps(raw_df: DataFrame) -> DataFrame:
    """Return each range of months with no dated rows between an account's first and last month."""
    active_months_df = filter_valid_dates(with_parsed_dates(raw_df)).select(
        "source_dir", month_index("posted_date").alias("at")
    )
    next_active_month = lead("at").over(Window.partitionBy("source_dir").orderBy("at"))
    gaps_df = active_months_df.distinct().select(
        "source_dir",
        month_index_to_key(col("at") + 1).alias("first_month"),
        month_index_to_key(next_active_month - 1).alias("last_month"),
        (next_active_month - col("at") - 1).alias("months_missing"),
    )
    return gaps_df.filter(col("months_missing") > 0)
