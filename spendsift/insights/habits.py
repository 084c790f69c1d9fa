"""Recurring charge detection and trip sessionization for an account's dated expenses.

Both pre-aggregate by day, so window partition sizes are bounded by the date range.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    datediff,
    lag,
    max_by,
    min_by,
    when,
)

from spendsift.functions.columns import max_by_weight
from spendsift.operators.expenses import with_merchant


def detect_recurring_charges(
    expenses_df: DataFrame,
    min_charges: int = 4,
    gap_days: tuple[int, int] = (26, 35),
    min_regular_share: float = 0.75,
) -> DataFrame:
    """Find merchants that charge an account roughly monthly and summarize their price changes.

    Each day with spend at a merchant counts as one charge, priced at that day's largest expense.
    """
    key_cols = ["source_dir", "merchant"]
    date_window = Window.partitionBy(*key_cols).orderBy("posted_date")
    is_regular = datediff("posted_date", lag("posted_date").over(date_window)).between(
        *gap_days
    )
    is_price_change = col("price") != lag("price").over(date_window)
    summary_df = (
        with_merchant(expenses_df)
        .filter(col("merchant").isNotNull())
        .groupBy(*key_cols, "posted_date")
        .agg(F.max("spend").alias("price"))
        .withColumns({"is_regular": is_regular, "is_change": is_price_change})
        .groupBy(*key_cols)
        .agg(
            count("*").alias("charges"),
            count_if("is_regular").alias("regular_gaps"),
            F.min("posted_date").alias("first_date"),
            F.max("posted_date").alias("last_date"),
            min_by("price", "posted_date").alias("first_price"),
            max_by("price", "posted_date").alias("last_price"),
            count_if("is_change").alias("price_changes"),
            F.max(when(col("is_change"), col("posted_date"))).alias("last_change_date"),
        )
    )
    is_mostly_regular = col("regular_gaps") >= (col("charges") - 1) * min_regular_share
    return summary_df.filter((col("charges") >= min_charges) & is_mostly_regular).drop(
        "regular_gaps"
    )


def sessionize_trips(travel_df: DataFrame, max_gap_days: int = 3) -> DataFrame:
    """Sessionize each account's travel expenses into trips, split at gaps over ``max_gap_days``."""
    date_window = Window.partitionBy("source_dir").orderBy("posted_date")
    gap_days = datediff("posted_date", lag("posted_date").over(date_window))
    trip_aggs = [
        F.min("first_date").alias("first_date"),
        F.max("last_date").alias("last_date"),
        F.sum("expenses").alias("expenses"),
        F.sum("spend").alias("spend"),
    ]
    return (
        travel_df.groupBy("source_dir", "posted_date", "category")
        .agg(count("*").alias("expenses"), F.sum("spend").alias("spend"))
        .withColumn("starts_trip", gap_days > max_gap_days)
        .withColumn("trip", count_if("starts_trip").over(date_window))
        .withColumns(
            {"first_date": col("posted_date"), "last_date": col("posted_date")}
        )
        .groupBy("source_dir", "trip", "category")
        .agg(*trip_aggs)
        .groupBy("source_dir", "trip")
        .agg(*trip_aggs, max_by_weight("category", "spend").alias("top_category"))
        .drop("trip")
    )
