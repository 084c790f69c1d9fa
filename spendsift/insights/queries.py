"""Account insight queries that run on a dataset directory."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from spendsift.dataset import Dataset
from spendsift.functions.money import cast_decimals_to_double
from spendsift.insights import anomalies, estimates, habits, matching, trends
from spendsift.operators.categorize import filter_by_group
from spendsift.operators.expenses import filter_valid_dates, find_transactions


def top_merchants(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top ten merchants by spend for each month and category group."""
    return cast_decimals_to_double(
        trends.top_merchants(Dataset(spark, data_dir).dated_labelled)
    )


def month_over_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare spend per account and category group month over month and year over year."""
    return cast_decimals_to_double(
        trends.month_over_month(Dataset(spark, data_dir).dated_labelled)
    )


def rolling_spend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute daily spend per account with trailing 7-day and 30-day totals."""
    return cast_decimals_to_double(
        trends.rolling_spend(filter_valid_dates(Dataset(spark, data_dir).expenses))
    )


def monthly_cash_flow(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute monthly cash flow, including the income and refunds that expense reports exclude."""
    return cast_decimals_to_double(
        trends.cash_flow(find_transactions(Dataset(spark, data_dir).rows))
    )


def recurring_charges(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect monthly subscriptions and bills in each account, with their price changes."""
    return cast_decimals_to_double(
        habits.detect_recurring_charges(
            filter_valid_dates(Dataset(spark, data_dir).expenses)
        )
    )


def trip_costs(spark: SparkSession, data_dir: str, group: str = "Trips") -> DataFrame:
    """Sessionize each account's travel expenses into trips and compute the cost of each."""
    return cast_decimals_to_double(
        habits.sessionize_trips(
            filter_by_group(Dataset(spark, data_dir).dated_labelled, group)
        )
    )


def unusual_charges(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find expenses that are high outliers for their account and category."""
    return cast_decimals_to_double(
        anomalies.unusual_charges(Dataset(spark, data_dir).labelled)
    )


def double_charges(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find suspected duplicate charges within each statement."""
    return cast_decimals_to_double(
        anomalies.double_charges(filter_valid_dates(Dataset(spark, data_dir).expenses))
    )


def match_refunds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Match each full refund to its original purchase."""
    return cast_decimals_to_double(
        matching.match_refunds(find_transactions(Dataset(spark, data_dir).rows))
    )


def match_transfers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find expenses that are transfers to another account in the same household."""
    return cast_decimals_to_double(
        matching.match_transfers(find_transactions(Dataset(spark, data_dir).rows))
    )


def net_monthly_spend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute monthly spend per account, net of refunds and transfers."""
    transactions_df = find_transactions(Dataset(spark, data_dir).rows)
    return cast_decimals_to_double(matching.net_monthly_spend(transactions_df))


def approx_merchant_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct merchants and accounts per category group, by month and overall."""
    return estimates.estimate_distinct_counts(Dataset(spark, data_dir).dated_labelled)


def approx_spend_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the median, 90th and 99th percentiles of spend per category."""
    return estimates.estimate_spend_quantiles(Dataset(spark, data_dir).labelled)
