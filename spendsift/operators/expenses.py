"""Extract typed expenses and receipts from raw statement rows."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    inline,
    lit,
    row_number,
    struct,
    when,
)

from spendsift.functions.columns import evaluate_once
from spendsift.functions.text import merchant_name
from spendsift.operators import signs
from spendsift.operators.cleaning import (
    clean_text,
    with_parsed_dates,
    with_parsed_amounts,
)
from spendsift.operators.ordering import SortedRows


def find_expenses(
    df: DataFrame,
    ratio: int = signs.POSITIVE_TO_NEGATIVE_RATIO,
    sources: DataFrame | None = None,
) -> DataFrame:
    """Return the rows that are expenses under their source's sign mode, cleaned and typed.

    Adds ``signed_amount`` (negative) and ``spend`` (its absolute value). Refunds are dropped, not
    netted, and identical transactions are not deduplicated. If ``sources`` is given, only rows
    from those sources are returned.
    """
    return filter_expenses(signs.with_sign_mode(df, ratio, sources))


def find_numbered_expenses(
    df: DataFrame,
    ratio: int = signs.POSITIVE_TO_NEGATIVE_RATIO,
    sources: DataFrame | None = None,
    in_order: bool = False,
) -> DataFrame:
    """Like ``find_expenses``, plus a zero-based ``row_index`` ordered by folder, file and position.

    Sign mode inference also counts each slice's expenses, so only the slices need a global sort.
    Rows are numbered within their slice, reusing the join's partitioning. With ``in_order``, the
    partitions follow ``row_index`` order, at the cost of an extra scan to sample the rows.
    """
    slice_counts = signs.infer_sign_modes_by_slice(
        df, *signs.spending_aggs_by_mode(), ratio=ratio
    ).select(
        *signs.SLICE_KEYS,
        "sign_mode",
        signs.select_metric_for_mode("expenses").alias("_expenses"),
    )
    slice_counts = signs.filter_slices_by_source(slice_counts, sources)
    slice_offsets = SortedRows(slice_counts, signs.SLICE_KEYS).with_total_before(
        "_expenses", "_before"
    )
    slice_window = Window.partitionBy(*signs.SLICE_KEYS).orderBy("source_row")
    join_fn = signs.join_slices_in_order if in_order else signs.join_slices
    numbered = _filter_outflows(join_fn(df, slice_offsets)).withColumn(
        "row_index", col("_before") + row_number().over(slice_window) - 1
    )
    return with_parsed_dates(clean_text(numbered.drop("_expenses", "_before")))


def filter_expenses(df: DataFrame) -> DataFrame:
    """Return the cleaned, typed expenses from raw rows that already have a ``sign_mode``."""
    return with_parsed_dates(clean_text(_filter_outflows(df)))


def explode_expenses_by_sign_mode(df: DataFrame) -> DataFrame:
    """Emit each raw row once for every ``sign_mode`` under which it would be an expense."""
    mode_amounts = (
        struct(lit(mode).alias("sign_mode"), amount.alias("signed_amount"))
        for mode, amount in signs.signed_amounts_by_mode().items()
    )
    signed = with_parsed_amounts(df).select(*df.columns, inline(array(*mode_amounts)))
    return with_parsed_dates(clean_text(signed.filter(col("signed_amount") < 0)))


def find_transactions(df: DataFrame) -> DataFrame:
    """Return dated rows that have a ``spend`` or an ``inflow``; each is null when absent.

    A row with an inflow is a receipt. One row can be both an expense and a receipt.
    """
    cash_flows = signs.with_inflow(
        signs.with_signed_amount(signs.with_sign_mode(df))
    ).withColumns(
        {
            "spend": when(col("signed_amount") < 0, -col("signed_amount")),
            "inflow": when(col("inflow") > 0, col("inflow")),
        }
    )
    return filter_valid_dates(
        with_parsed_dates(
            clean_text(cash_flows.filter(coalesce("spend", "inflow").isNotNull()))
        )
    )


def filter_valid_dates(df: DataFrame, date_column: str = "posted_date") -> DataFrame:
    """Return the rows with a valid date in ``date_column``."""
    parsed = evaluate_once(df, **{date_column: col(date_column)})
    return parsed.filter(col(date_column).isNotNull())


def with_merchant(df: DataFrame) -> DataFrame:
    """Add ``merchant`` to cleaned rows; null if the description contains no letters."""
    return evaluate_once(df, merchant=merchant_name("description"))


def _filter_outflows(df: DataFrame) -> DataFrame:
    signed = signs.with_signed_amount(df)
    return signed.filter(col("signed_amount") < 0).withColumn(
        "spend", -col("signed_amount")
    )
