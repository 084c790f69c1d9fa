"""Infer each statement file's sign convention and normalize its amounts.

Banks record spending as a debit, a negative amount or a positive amount, and files do not declare
which. The convention is inferred from counts over each source's rows and exposed as ``sign_mode``.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count_if,
    first,
    floor,
    greatest,
    lit,
    signum,
    sqrt,
    struct,
    when,
)

from spendsift.functions.columns import (
    ColumnOrName,
    as_column,
    evaluate_once,
    union_by_name,
)
from spendsift.functions.money import parse_money
from spendsift.functions.text import is_missing
from spendsift.operators.cleaning import with_parsed_amounts
from spendsift.schema import SOURCE_KEYS

DEBIT = "debit"
AMOUNT_NEGATIVE = "amount_negative"
AMOUNT_POSITIVE = "amount_positive"
CREDIT_ONLY = "credit_only"
UNKNOWN = "unknown"
SPENDING_MODES = (DEBIT, AMOUNT_NEGATIVE, AMOUNT_POSITIVE)

# Negative amounts are treated as spending if there is at least one per this many positive amounts.
POSITIVE_TO_NEGATIVE_RATIO = 5

SIGN_COUNT_COLUMNS = (
    "debit_cells",
    "amount_cells",
    "credit_cells",
    "negatives",
    "positives",
)
SLICE_KEYS = (*SOURCE_KEYS, "source_slice")


def sign_count_aggs() -> list[Column]:
    """Return additive counts over ``with_parsed_amounts`` output, used to infer the sign mode."""
    return [
        count_if(~is_missing("debit")).alias("debit_cells"),
        count_if(~is_missing("amount")).alias("amount_cells"),
        count_if(~is_missing("credit")).alias("credit_cells"),
        count_if(col("amount_value") < 0).alias("negatives"),
        count_if(col("amount_value") > 0).alias("positives"),
    ]


def infer_amount_mode(
    negative_count: ColumnOrName,
    positive_count: ColumnOrName,
    ratio: int = POSITIVE_TO_NEGATIVE_RATIO,
) -> Column:
    """Infer which sign denotes spending from an amount column's negative and positive counts."""
    threshold = greatest(lit(1), floor(as_column(positive_count) / ratio))
    return when(as_column(negative_count) >= threshold, AMOUNT_NEGATIVE).otherwise(
        AMOUNT_POSITIVE
    )


def sign_mode(ratio: int = POSITIVE_TO_NEGATIVE_RATIO) -> Column:
    """Infer the sign mode from a source's counts. A populated debit column takes precedence."""
    return (
        when(col("debit_cells") > 0, DEBIT)
        .when(
            col("amount_cells") > 0, infer_amount_mode("negatives", "positives", ratio)
        )
        .when(col("credit_cells") > 0, CREDIT_ONLY)
        .otherwise(UNKNOWN)
    )


def signed_amounts_by_mode() -> dict[str, Column]:
    """Map each spending mode to its signed amount expression. Requires ``with_parsed_amounts``."""
    return {
        DEBIT: -col("debit_value"),
        AMOUNT_NEGATIVE: col("amount_value"),
        AMOUNT_POSITIVE: -col("amount_value"),
    }


def select_by_mode(
    exprs_by_mode: Mapping[str, Column], mode: ColumnOrName = "sign_mode"
) -> Column:
    """Select the expression for the row's mode, or null if the mode has none."""
    return coalesce(
        *(when(as_column(mode) == name, expr) for name, expr in exprs_by_mode.items())
    )


def select_metric_for_mode(metric: str, mode: ColumnOrName = "sign_mode") -> Column:
    """Select the ``<metric>_<mode>`` column for the row's mode, or 0 for a non-spending mode.

    Aggregating a metric for every mode and selecting afterwards takes one pass over the rows,
    whereas inferring the mode first would take two passes and a join.
    """
    exprs_by_mode = {name: col(f"{metric}_{name}") for name in SPENDING_MODES}
    return coalesce(select_by_mode(exprs_by_mode, mode), lit(0))


def spending_aggs_by_mode() -> list[Column]:
    """Return ``expenses_<mode>`` and ``spend_<mode>`` aggregates for ``select_metric_for_mode``."""
    aggs = []
    for mode, amount in signed_amounts_by_mode().items():
        aggs.append(count_if(amount < 0).alias(f"expenses_{mode}"))
        aggs.append(F.sum(when(amount < 0, -amount)).alias(f"spend_{mode}"))
    return aggs


def infer_sign_modes(
    rows: DataFrame, *aggs: Column, ratio: int = POSITIVE_TO_NEGATIVE_RATIO
) -> DataFrame:
    """Return one row per source with its sign counts, any extra ``aggs`` and its ``sign_mode``."""
    counts_df = (
        with_parsed_amounts(rows).groupBy(*SOURCE_KEYS).agg(*sign_count_aggs(), *aggs)
    )
    return counts_df.withColumn("sign_mode", sign_mode(ratio))


def with_source_slice(rows: DataFrame) -> DataFrame:
    """Add ``source_slice``, which splits each source into ranges of consecutive rows.

    Joins and windows are keyed by slice rather than source, so a huge file spans many tasks.
    Later slices are larger: slice count and slice size both grow with the square root of the
    file's length. The first holds 1,023 rows, so a typical statement fits in a single slice.
    """
    position = col("source_row").cast("double")
    signed_sqrt = signum(position) * sqrt(F.abs(position))
    return rows.withColumn("source_slice", floor(signed_sqrt / 32))


def infer_sign_modes_by_slice(
    rows: DataFrame, *aggs: Column, ratio: int = POSITIVE_TO_NEGATIVE_RATIO
) -> DataFrame:
    """Return one row per slice with slice-level ``aggs`` and the source-level ``sign_mode``."""
    counts_df = (
        with_parsed_amounts(with_source_slice(rows))
        .groupBy(*SLICE_KEYS)
        .agg(*sign_count_aggs(), *aggs)
    )
    source_window = Window.partitionBy(*SOURCE_KEYS)
    totals_df = counts_df.withColumns(
        {name: F.sum(name).over(source_window) for name in SIGN_COUNT_COLUMNS}
    )
    return totals_df.withColumn("sign_mode", sign_mode(ratio)).drop(*SIGN_COUNT_COLUMNS)


def filter_slices_by_source(slices: DataFrame, sources: DataFrame | None) -> DataFrame:
    """Filter slices to ``sources``, if given. Joining the result to the rows filters them too."""
    return (
        slices
        if sources is None
        else slices.join(sources, list(SOURCE_KEYS), "left_semi")
    )


def join_slices(rows: DataFrame, slices: DataFrame) -> DataFrame:
    """Join each row to its slice's columns.

    The slices table grows with the data, so broadcast and hash joins are avoided: a sort-merge
    join can spill to disk, regardless of the number of partitions.
    """
    return with_source_slice(rows).join(slices.hint("merge"), list(SLICE_KEYS))


def join_slices_in_order(rows: DataFrame, slices: DataFrame) -> DataFrame:
    """Join like ``join_slices``, using one shuffle that also orders the rows across partitions.

    Each slice record is unioned with the rows, sorted just before its own, and forward-filled.
    """
    rows = with_source_slice(rows).dropna(subset=list(SLICE_KEYS))
    slice_struct = struct(*(name for name in slices.columns if name not in SLICE_KEYS))
    union_df = union_by_name(
        [rows, slices.select(*SLICE_KEYS, slice_struct.alias("_slice"))]
    ).repartitionByRange(*SLICE_KEYS)
    slice_window = Window.partitionBy(*SLICE_KEYS).orderBy("source_row")
    running_window = slice_window.rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    filled_df = union_df.withColumn("_slice", first("_slice").over(running_window))
    return (
        filled_df.dropna(subset=["source_row", "_slice"])
        .select("*", "_slice.*")
        .drop("_slice")
    )


def with_sign_mode(
    rows: DataFrame,
    ratio: int = POSITIVE_TO_NEGATIVE_RATIO,
    sources: DataFrame | None = None,
) -> DataFrame:
    """Add each row's source ``sign_mode``. Call before filtering, which would bias the inference."""
    return join_slices(
        rows,
        filter_slices_by_source(infer_sign_modes_by_slice(rows, ratio=ratio), sources),
    )


def with_signed_amount(rows: DataFrame) -> DataFrame:
    """Add ``signed_amount``, negative for spending, to rows that have a ``sign_mode``."""
    mode = col("sign_mode")
    raw_amount = when(mode == DEBIT, col("debit")).when(
        mode.isin(*SPENDING_MODES), col("amount")
    )
    value = col("_value")
    return (
        evaluate_once(rows.withColumn("_cell", raw_amount), _value=parse_money("_cell"))
        .withColumn(
            "signed_amount", when(mode == AMOUNT_NEGATIVE, value).otherwise(-value)
        )
        .drop("_cell", "_value")
    )


def with_inflow(rows: DataFrame) -> DataFrame:
    """Add ``inflow``, the amount received (0 if none). Requires ``with_signed_amount``."""
    zero = lit(0)
    credit = when(col("sign_mode").isin(DEBIT, CREDIT_ONLY), parse_money("credit"))
    return evaluate_once(
        rows, inflow=greatest(credit, zero) + greatest("signed_amount", zero)
    )
