"""Anomaly detection for outlier and duplicate charges."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    ceil,
    col,
    count,
    datediff,
    explode,
    row_number,
    when,
)

from spendsift.operators.ordering import number_rows, with_previous
from spendsift.operators.skew import SkewAwareRows, salted_join
from spendsift.schema import SOURCE_KEYS
from spendsift.workspace import materialize

_QUARTILES = {"lower_quartile": 1, "upper_quartile": 3}


def unusual_charges(
    categorized_df: DataFrame, min_expenses: int = 8, iqr_multiplier: int = 3
) -> DataFrame:
    """Return expenses that are high outliers for their account and category.

    The threshold is Tukey's upper fence: the upper quartile plus ``iqr_multiplier`` times the
    interquartile range.
    """
    columns = ["row_id", "source_dir", "category", "description_clean", "spend"]
    quartiles_df = with_quartiles(
        categorized_df.select(columns), ["source_dir", "category"]
    )
    q1, q3 = map(col, _QUARTILES)
    is_outlier = col("spend") > q3 + iqr_multiplier * (q3 - q1)
    return quartiles_df.filter(is_outlier & (col("peers") >= min_expenses)).select(
        *columns, *_QUARTILES
    )


def with_quartiles(expenses_df: DataFrame, group_cols: Sequence[str]) -> DataFrame:
    """Add each group's row count (``peers``) and exact spend quartiles, without interpolation."""

    def get_quartile_rank(quartile: int) -> Column:
        return ceil(col("peers") * quartile / 4)

    quartile_aggs = {
        name: F.max(when(col("place") == get_quartile_rank(quartile), col("spend")))
        for name, quartile in _QUARTILES.items()
    }
    non_skewed_df, skewed_df = SkewAwareRows(
        materialize(expenses_df), group_cols
    ).split()
    group_window = Window.partitionBy(*group_cols)
    result_df = (
        non_skewed_df.withColumn(
            "place", row_number().over(group_window.orderBy("spend"))
        )
        .withColumn("peers", count("*").over(group_window))
        .withColumns(
            {name: agg.over(group_window) for name, agg in quartile_aggs.items()}
        )
        .drop("place")
    )
    if skewed_df is None:
        return result_df

    order_cols = ["spend", "row_id"]
    ranked_df = number_rows(
        skewed_df.select(*group_cols, *order_cols), order_cols, group_cols, "place"
    )
    quartile_ranks = array_distinct(array(*map(get_quartile_rank, _QUARTILES.values())))
    stats_df = (
        skewed_df.groupBy(*group_cols)
        .agg(count("*").alias("peers"))
        .withColumn("place", explode(quartile_ranks))
        .join(ranked_df, [*group_cols, "place"])
        .groupBy(*group_cols, "peers")
        .agg(*(agg.alias(name) for name, agg in quartile_aggs.items()))
    )
    return result_df.unionByName(
        salted_join(skewed_df, materialize(stats_df), group_cols, ["row_id"])
    )


def double_charges(expenses_df: DataFrame, max_days: int = 2) -> DataFrame:
    """Return dated expenses that look like duplicate charges.

    An expense is flagged if the previous one with the same statement, description and amount was
    posted at most ``max_days`` days earlier.
    """
    key_cols = [*SOURCE_KEYS, "description_clean", "spend"]
    order_cols = ["posted_date", "source_row"]
    candidates_df = expenses_df.filter(col("description") != "").select(
        "row_id", *key_cols, *order_cols
    )
    pairs_df = with_previous(
        candidates_df, ["row_id", "posted_date"], order_cols, key_cols
    ).select(
        "row_id",
        col("previous.row_id").alias("earlier_row_id"),
        *SOURCE_KEYS,
        "posted_date",
        "description_clean",
        "spend",
        datediff("posted_date", "previous.posted_date").alias("days_apart"),
    )
    return pairs_df.filter(col("days_apart") <= max_days)
