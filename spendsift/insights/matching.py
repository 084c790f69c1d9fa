"""Match expenses to receipts (inflows) to identify refunds and transfers within a household.

Both are as-of joins. The lookup side is first pruned to the only two rows per join key and day
that can be selected: the best candidate, and a fallback in case it is excluded. This keeps the
cost linear even if millions of rows share the same amount and date.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_append,
    asc,
    bool_or,
    col,
    collect_list,
    date_sub,
    datediff,
    desc,
    explode,
    get,
    last,
    lit,
    sequence,
    sort_array,
    struct,
    when,
)

from spendsift.functions.dates import month_key
from spendsift.functions.money import total
from spendsift.functions.paths import folder_of
from spendsift.operators.expenses import with_merchant
from spendsift.operators.skew import salted_join
from spendsift.workspace import materialize


def match_refunds(transactions_df: DataFrame, max_days: int = 60) -> DataFrame:
    """Match each receipt to the latest prior expense with the same account, merchant and amount.

    Same-day expenses are eligible. Receipts are matched independently, so one expense may match
    several receipts.
    """
    join_keys = ["source_dir", "merchant", "amount"]
    daily_keys = [*join_keys, "posted_date"]
    with_merchant_df = with_merchant(transactions_df).filter(
        col("merchant").isNotNull()
    )
    expenses_df, receipts_df = _split_expenses_and_receipts(
        with_merchant_df, "merchant"
    )

    receipt_keys_df = receipts_df.select(join_keys).distinct()
    refundable_df = salted_join(
        expenses_df, receipt_keys_df, join_keys, ["row_id"], "left_semi"
    )
    purchase_struct = struct("posted_date", "row_id").alias("purchase")
    purchases_df = _top_two_per_key(refundable_df, daily_keys, desc("row_id")).select(
        *daily_keys, purchase_struct
    )
    prior_days_window = Window.partitionBy(*join_keys).orderBy("posted_date")
    prior_days_window = prior_days_window.rowsBetween(Window.unboundedPreceding, -1)
    latest_prior_purchase = last(get("same_day", 0), ignorenulls=True).over(
        prior_days_window
    )
    candidates_df = (
        purchases_df.unionByName(
            receipts_df.select(daily_keys), allowMissingColumns=True
        )
        .groupBy(*daily_keys)
        .agg(sort_array(collect_list("purchase"), asc=False).alias("same_day"))
        .select(
            *daily_keys,
            array_append("same_day", latest_prior_purchase).alias("choices"),
        )
    )

    # Exclude self-matches, since a row can have both a debit and a credit.
    best_match = get(
        F.filter("choices", lambda candidate: candidate["row_id"] != col("row_id")), 0
    )
    joined_df = salted_join(
        receipts_df, candidates_df, daily_keys, ["row_id"]
    ).withColumn("chosen", best_match)
    return joined_df.select(
        col("row_id").alias("refund_row_id"),
        col("chosen.row_id").alias("expense_row_id"),
        "source_dir",
        "merchant",
        col("amount").alias("refunded"),
        datediff("posted_date", "chosen.posted_date").alias("days_later"),
    ).filter(col("days_later") <= max_days)


def match_transfers(transactions_df: DataFrame, max_days: int = 3) -> DataFrame:
    """Match each expense to the first receipt of equal amount in another account of its household.

    A household is the parent directory of its accounts. One receipt may match several expenses.
    """
    daily_keys = ["household", "amount", "posted_date"]
    household_df = transactions_df.filter(col("source_dir").contains("/"))
    household_df = household_df.withColumn("household", folder_of("source_dir"))
    expenses_df, receipts_df = _split_expenses_and_receipts(household_df, "household")

    first_per_account_df = receipts_df.groupBy(*daily_keys, "source_dir").agg(
        F.min("row_id").alias("row_id")
    )
    receipt_struct = struct("days_later", "row_id", "source_dir")
    candidates_df = (
        _top_two_per_key(first_per_account_df, daily_keys, asc("row_id"))
        .withColumn("days_later", explode(sequence(lit(0), lit(max_days))))
        .withColumn("posted_date", date_sub("posted_date", "days_later"))
        .groupBy(*daily_keys)
        .agg(sort_array(collect_list(receipt_struct)).alias("choices"))
    )

    other_account_receipts = F.filter(
        "choices", lambda candidate: candidate["source_dir"] != col("source_dir")
    )
    joined_df = salted_join(expenses_df, candidates_df, daily_keys, ["row_id"])
    return joined_df.withColumn(
        "chosen", explode(F.slice(other_account_receipts, 1, 1))
    ).select(
        col("row_id").alias("expense_row_id"),
        col("chosen.row_id").alias("receipt_row_id"),
        col("source_dir").alias("from_dir"),
        col("chosen.source_dir").alias("to_dir"),
        col("amount").alias("moved"),
        col("chosen.days_later").alias("days_later"),
    )


def net_monthly_spend(transactions_df: DataFrame) -> DataFrame:
    """Compute monthly spend per account, net of refunds and transfers.

    Each matched expense is deducted once, in the month it was posted. An expense that matches
    both a refund and a transfer counts as refunded.
    """
    columns = ["row_id", "source_dir", "description", "posted_date", "spend", "inflow"]
    transactions_df = materialize(transactions_df.select(columns))
    matched_expenses_df = (
        match_refunds(transactions_df)
        .select("expense_row_id", lit(True).alias("is_refund"))
        .union(match_transfers(transactions_df).select("expense_row_id", lit(False)))
        .groupBy(col("expense_row_id").alias("row_id"))
        .agg(bool_or("is_refund").alias("is_refund"))
    )
    spend = col("spend")
    is_refund = col("is_refund")
    conditions = {
        "refunded": is_refund,
        "transferred": ~is_refund,
        "net_spend": is_refund.isNull(),
    }
    return (
        transactions_df.filter(spend.isNotNull())
        .join(matched_expenses_df, "row_id", "left")
        .groupBy("source_dir", month_key("posted_date").alias("month"))
        .agg(
            F.sum(spend).alias("gross_spend"),
            *(
                total(when(condition, spend)).alias(name)
                for name, condition in conditions.items()
            ),
        )
    )


def _split_expenses_and_receipts(
    transactions_df: DataFrame, key_col: str
) -> tuple[DataFrame, DataFrame]:
    """Split transactions into expenses and receipts in one scan, each with an ``amount`` column."""
    columns = ["row_id", "source_dir", key_col, "posted_date"]
    materialized_df = materialize(transactions_df.select(*columns, "spend", "inflow"))
    amount_type = materialized_df.schema["inflow"].dataType
    expenses_df, receipts_df = (
        materialized_df.filter(col(amount_col).isNotNull()).select(
            *columns, col(amount_col).cast(amount_type).alias("amount")
        )
        for amount_col in ("spend", "inflow")
    )
    return expenses_df, receipts_df


def _top_two_per_key(
    df: DataFrame, key_cols: Sequence[str], order_by: Column
) -> DataFrame:
    """Return the top two rows per key. Spark applies the limit in each task before the shuffle."""
    row_number = F.row_number().over(Window.partitionBy(*key_cols).orderBy(order_by))
    return df.withColumn("_place", row_number).filter(col("_place") <= 2).drop("_place")
