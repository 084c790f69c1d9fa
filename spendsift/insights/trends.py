"""Spending trends over time.

Rows are aggregated by day or month before any window function runs, so window partition sizes
are bounded by the date range rather than by an account's transaction count.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    desc,
    first,
    grouping,
    lit,
    row_number,
    trunc,
    unix_date,
    year,
)

from spendsift.functions.dates import month_key, month_index
from spendsift.functions.money import share, total
from spendsift.operators.expenses import with_merchant


def top_merchants(categorized_df: DataFrame, top_n: int = 10) -> DataFrame:
    """Return the ``top_n`` merchants by spend on dated expenses per month and category group.

    The subtotal row for each month and group is ranked ahead of its merchants. It therefore
    passes the top-N filter, which Spark applies before the shuffle, and shares can be computed
    without a join.
    """
    group_cols = ["month", "category_group"]
    totals_df = (
        with_merchant(categorized_df)
        .withColumn("month", month_key("posted_date"))
        .groupingSets([[*group_cols, "merchant"], group_cols], *group_cols, "merchant")
        .agg(
            (grouping("merchant") == 1).alias("is_total"),
            count("*").alias("expenses"),
            F.sum("spend").alias("spend"),
        )
        .filter(col("is_total") | col("merchant").isNotNull())
    )
    rank_window = Window.partitionBy(*group_cols).orderBy(
        desc("is_total"), desc("spend"), "merchant"
    )
    return (
        totals_df.withColumn("line", row_number().over(rank_window))
        .filter(col("line") <= top_n + 1)
        .withColumn("share", share("spend", first("spend").over(rank_window)))
        .withColumn("place", col("line") - 1)
        .filter(col("place") > 0)
        .select(*group_cols, "place", "merchant", "expenses", "spend", "share")
    )


def month_over_month(categorized_df: DataFrame) -> DataFrame:
    """Compare spend per account and category group month over month and year over year."""
    key_cols = ["source_dir", "category_group"]
    month_window = Window.partitionBy(*key_cols).orderBy(month_index("month"))
    ytd_window = Window.partitionBy(*key_cols, year("month")).orderBy("month")

    def get_lagged_spend(months: int) -> Column:
        return coalesce(
            F.sum("spend").over(month_window.rangeBetween(-months, -months)), lit(0)
        )

    previous_spend = get_lagged_spend(1)
    return (
        categorized_df.groupBy(*key_cols, trunc("posted_date", "month").alias("month"))
        .agg(F.sum("spend").alias("spend"))
        .withColumns(
            {
                "previous_spend": previous_spend,
                "year_ago_spend": get_lagged_spend(12),
                "change_ratio": share(col("spend") - previous_spend, previous_spend),
                "year_to_date": F.sum("spend").over(ytd_window),
            }
        )
        .withColumn("month", month_key("month"))
    )


def rolling_spend(
    expenses_df: DataFrame, window_days: tuple[int, ...] = (7, 30)
) -> DataFrame:
    """Compute daily spend per account with a trailing total for each size in ``window_days``.

    Windows span calendar days and include the current day.
    """
    date_window = Window.partitionBy("source_dir").orderBy(unix_date("posted_date"))
    rolling_sums = {
        f"spend_{days}d": F.sum("spend").over(date_window.rangeBetween(1 - days, 0))
        for days in window_days
    }
    daily_df = expenses_df.groupBy("source_dir", "posted_date").agg(
        count("*").alias("expenses"), F.sum("spend").alias("spend")
    )
    return daily_df.withColumns(rolling_sums)


def cash_flow(transactions_df: DataFrame) -> DataFrame:
    """Compute inflow, spend, net cash flow and its running total per account and month."""
    cumulative_window = Window.partitionBy("source_dir").orderBy("month")
    return (
        transactions_df.groupBy("source_dir", month_key("posted_date").alias("month"))
        .agg(
            count("spend").alias("expenses"),
            count("inflow").alias("receipts"),
            total("spend").alias("spend"),
            total("inflow").alias("inflow"),
        )
        .withColumn("net", col("inflow") - col("spend"))
        .withColumn("running_net", F.sum("net").over(cumulative_window))
    )
