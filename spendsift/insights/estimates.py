"""Approximate aggregates using mergeable sketches, which shuffle a few KB per group and task."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    count,
    explode,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    lit,
    percentile_approx,
)

from spendsift.functions.dates import month_key
from spendsift.operators.expenses import with_merchant
from spendsift.reports.summaries import ALL_LABEL

# 2**14 HyperLogLog registers give a standard error of about 0.8%.
_LOG2_REGISTERS = 14
QUANTILES = {"p50": 0.5, "p90": 0.9, "p99": 0.99}


def estimate_distinct_counts(categorized_df: DataFrame) -> DataFrame:
    """Estimate distinct merchants and accounts per category group, by month and overall.

    Expects dated expenses. The overall row, with month ``__ALL__``, merges the monthly sketches.
    """
    source_cols = {"merchants": "merchant", "accounts": "source_dir"}
    sketches = (
        hll_sketch_agg(col, _LOG2_REGISTERS).alias(name)
        for name, col in source_cols.items()
    )
    estimates = (
        hll_sketch_estimate(hll_union_agg(name)).alias(name) for name in source_cols
    )
    return (
        with_merchant(categorized_df)
        .groupBy("category_group", month_key("posted_date").alias("month"))
        .agg(count("*").alias("expenses"), *sketches)
        .withColumn("month", explode(array("month", lit(ALL_LABEL))))
        .groupBy("category_group", "month")
        .agg(F.sum("expenses").alias("expenses"), *estimates)
    )


def estimate_spend_quantiles(
    categorized_df: DataFrame, accuracy: int = 2_000
) -> DataFrame:
    """Compute the min, max and approximate ``QUANTILES`` of spend per category.

    The relative rank error is at most ``1 / accuracy``.
    """
    spend = F.col("spend").cast("double")
    stats_df = categorized_df.groupBy("category").agg(
        count("*").alias("expenses"),
        F.min(spend).alias("min_spend"),
        percentile_approx(spend, list(QUANTILES.values()), accuracy).alias("quantiles"),
        F.max(spend).alias("max_spend"),
    )
    quantile_cols = (
        F.col("quantiles")[i].alias(name) for i, name in enumerate(QUANTILES)
    )
    return stats_df.select(
        "category", "expenses", "min_spend", *quantile_cols, "max_spend"
    )
