"""Aggregate expenses by merchant, defined as the uppercased letters of the description."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, when

from spendsift.functions.columns import max_by_weight
from spendsift.operators.expenses import with_merchant


def merchant_totals(expenses: DataFrame) -> DataFrame:
    """Return the expense count (``expenses``) and total ``spend`` per merchant."""
    return _count_and_sum(expenses, "merchant")


def merchant_profiles(expenses: DataFrame) -> DataFrame:
    """Return ``merchant_totals`` plus the most common description and spelling and account counts.

    Pre-aggregating by (merchant, spelling) and (merchant, account) mitigates skew by spreading
    high-volume merchants across the cluster.
    """
    by_spelling = ["merchant", "description_clean"]
    by_account = ["merchant", "source_dir"]
    counts = (
        _filter_with_merchant(expenses)
        .groupingSets(
            [by_spelling, by_account], "merchant", "description_clean", "source_dir"
        )
        .agg(count("*").alias("expenses"), F.sum("spend").alias("spend"))
    )
    is_spelling = col("description_clean").isNotNull()
    return counts.groupBy("merchant").agg(
        max_by_weight("description_clean", "expenses").alias("usual_description"),
        count("description_clean").alias("spellings"),
        count("source_dir").alias("accounts"),
        F.sum(when(is_spelling, col("expenses"))).alias("expenses"),
        F.sum(when(is_spelling, col("spend"))).alias("spend"),
    )


def merchant_categories(labelled: DataFrame) -> DataFrame:
    """Return ``merchant_totals`` plus each merchant's most frequent rule-assigned ``category``.

    The category is null if no rule matches any of the merchant's expenses.
    """
    return (
        _count_and_sum(labelled, "merchant", "matched_category")
        .groupBy("merchant")
        .agg(
            max_by_weight("matched_category", "expenses").alias("category"),
            F.sum("expenses").alias("expenses"),
            F.sum("spend").alias("spend"),
        )
    )


def _filter_with_merchant(expenses: DataFrame) -> DataFrame:
    return with_merchant(expenses).filter(col("merchant").isNotNull())


def _count_and_sum(expenses: DataFrame, *keys: str) -> DataFrame:
    aggregations = count("*").alias("expenses"), F.sum("spend").alias("spend")
    return _filter_with_merchant(expenses).groupBy(*keys).agg(*aggregations)
