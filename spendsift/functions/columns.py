"""General-purpose Column and DataFrame helpers."""

from __future__ import annotations

import json
from collections.abc import Iterable
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, from_json, inline, lit, struct, when

ColumnOrName = Column | str


def as_column(column: ColumnOrName) -> Column:
    """Convert a column name to a Column, returning Column inputs unchanged."""
    return col(column) if isinstance(column, str) else column


def quoted(name: str) -> str:
    """Quote a column name with backticks so it can safely contain dots or backticks."""
    return "`" + name.replace("`", "``") + "`"


def long_array(values: Iterable[int]) -> Column:
    """Build a constant array of longs from a single JSON literal, regardless of length."""
    return from_json(lit(json.dumps(list(values))), "array<bigint>")


def text_array(values: Iterable[str]) -> Column:
    """Build a constant array of strings from a single JSON literal, regardless of length."""
    return from_json(lit(json.dumps(list(values))), "array<string>")


def max_by_weight(value: ColumnOrName, weight: ColumnOrName) -> Column:
    """Aggregate to the non-null ``value`` with the highest ``weight``, or the smallest if tied."""
    value = as_column(value)
    sort_key = struct((-as_column(weight)).alias("rank"), value.alias("value"))
    return F.min(when(value.isNotNull(), sort_key))["value"]


def evaluate_once(table: DataFrame, **columns: Column) -> DataFrame:
    """Add columns like ``withColumns``, but evaluate each expensive expression only once.

    Spark inlines a column's expression into every downstream filter and lambda that references
    it. Generator output is never inlined, so the columns are passed through a single-element
    ``inline`` as an optimization barrier.
    """
    values = struct(*(column.alias(name) for name, column in columns.items()))
    passthrough_cols = [quoted(name) for name in table.columns if name not in columns]
    return table.select(*passthrough_cols, inline(array(values)))


def union_by_name(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with nulls."""
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), dfs)
