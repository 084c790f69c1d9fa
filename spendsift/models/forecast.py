"""Forecast monthly spend per account with a linear trend."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, greatest, lit

from spendsift.functions.dates import month_index_to_key, month_index
from spendsift.functions.money import share


def forecast_next_month(expenses: DataFrame, min_months: int = 6) -> DataFrame:
    """Forecast each account's next monthly spend from dated expenses using least squares.

    Months are indexed 0 to n - 1, so the closed-form fit needs only sum(spend) and
    sum(spend * month). Months without spend contribute to neither sum, so no gap filling is
    needed. Both sums remain exact decimals until the final division.
    """
    monthly_spend = expenses.groupBy(
        "source_dir", month_index("posted_date").alias("month")
    ).agg(F.sum("spend").alias("spend"))
    account_stats = monthly_spend.groupBy("source_dir").agg(
        F.min("month").alias("first"),
        F.max("month").alias("last"),
        F.sum("spend").alias("spend"),
        F.sum(col("spend") * col("month")).alias("weighted"),
    )
    num_months = (col("last") - col("first") + 1).cast("bigint")
    spend = col("spend")
    weighted_spend = col("weighted") - spend * col("first")
    slope = share(
        12 * weighted_spend - 6 * (num_months - 1) * spend,
        num_months * (num_months * num_months - 1),
    )
    forecast = share(
        6 * weighted_spend - 2 * (num_months - 1) * spend, num_months * (num_months - 1)
    )
    return account_stats.filter(num_months >= min_months).select(
        "source_dir",
        num_months.cast("int").alias("months"),
        share(spend, num_months).alias("mean_spend"),
        slope.alias("slope"),
        month_index_to_key(col("last") + 1).alias("next_month"),
        greatest(forecast, lit(0.0)).alias("forecast"),
    )
