"""Query entry points that run the merchant jobs on a dataset folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from spendsift.dataset import Dataset
from spendsift.functions.money import cast_decimals_to_double
from spendsift.merchants import families, names, payees, similarity


def merchant_names(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group descriptions that differ only in case, numbers or punctuation into merchants."""
    return cast_decimals_to_double(
        names.merchant_profiles(Dataset(spark, data_dir).expenses)
    )


def merchant_families(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster misspelled and truncated merchant names to report their combined spend."""
    totals = names.merchant_totals(Dataset(spark, data_dir).expenses)
    return cast_decimals_to_double(families.merchant_families(totals))


def spread_categories(spark: SparkSession, data_dir: str) -> DataFrame:
    """Propagate rule-assigned categories to uncategorized merchants via chains of similar names."""
    categories = names.merchant_categories(Dataset(spark, data_dir).labelled)
    return cast_decimals_to_double(families.propagate_categories(categories))


def similar_merchant_lookup(spark: SparkSession, data_dir: str) -> DataFrame:
    """For merchants that match no rule, return a similarly spelled merchant and its category."""
    categories = names.merchant_categories(Dataset(spark, data_dir).labelled)
    return similarity.find_similar_merchants(categories)


def readable_payee_names(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each account's descriptions with a human-readable payee name."""
    return payees.extract_payees(Dataset(spark, data_dir).rows)
