"""Column expressions shared by the document operators."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    array_append,
    array_join,
    array_prepend,
    coalesce,
    col,
    crc32,
    length,
    lit,
    size,
    struct,
    transform,
    when,
    xxhash64,
    zip_with,
)

from spendsift.functions.columns import quoted

SPANS_SCHEMA = "array<struct<start: bigint, end: bigint>>"


def doc_id() -> Column:
    """Return ``doc_id`` cast to long."""
    return col("doc_id").cast("long").alias("doc_id")


def text_or_empty() -> Column:
    """Return ``text`` with nulls replaced by empty strings."""
    return coalesce("text", lit("")).alias("text")


def select_id_and_text_bytes(docs: DataFrame) -> DataFrame:
    """Select ``doc_id`` and ``text``, encoding the text as UTF-8 and treating null as empty."""
    return docs.select(doc_id(), text_or_empty().cast("binary").alias("text"))


def document_key() -> Column:
    """Build a null-safe join key that distinguishes texts sharing an id. Null ids sort last."""
    return struct(
        col("doc_id").isNull().alias("no_id"),
        doc_id(),
        xxhash64("text").alias("text_hash"),
    ).alias("document")


def in_fold(num_folds: int, fold: int) -> Column:
    """Check whether the id string's CRC-32 modulo ``num_folds`` is ``fold``; false for null ids."""
    return (crc32(col("doc_id").cast("string")) % num_folds).eqNullSafe(fold)


def alias_passthrough_columns(docs: DataFrame) -> list[Column]:
    """Alias all columns except ``text`` by position to avoid collisions with temporary columns."""
    indexed_columns = enumerate(docs.columns)
    return [
        col(quoted(name)).alias(f"aside_{i}")
        for i, name in indexed_columns
        if name != "text"
    ]


def restored(df: DataFrame, original_df: DataFrame, text: Column) -> DataFrame:
    """Undo ``alias_passthrough_columns``, restoring the original columns with a new ``text``."""
    columns = (
        text if name == "text" else f"aside_{i}"
        for i, name in enumerate(original_df.columns)
    )
    return df.select(*columns).toDF(*original_df.columns)


def bind_once(value: Column, func: Callable[[Column], Column]) -> Column:
    """Apply ``func`` to ``value``, bound to a lambda variable so that it is evaluated only once.

    A lambda that references a binary column directly copies all its bytes for every element,
    which takes quadratic time.
    """
    return transform(array(value), lambda bound_value: func(bound_value))[0]


def remove_spans(data: Column, spans: Column) -> Column:
    """Remove sorted, disjoint byte ``spans`` from ``data``. Both must be plain column references."""
    starts = array_prepend(spans["end"], lit(0).cast("long"))
    ends = array_append(spans["start"], length(data).cast("long"))

    def extract_gaps(value: Column) -> Column:
        return zip_with(
            starts, ends, lambda start, end: value.substr(start + 1, end - start)
        )

    remaining_bytes = array_join(
        bind_once(data, extract_gaps).cast("array<string>"), ""
    ).cast("binary")
    return when(size(spans) > 0, remaining_bytes).otherwise(data)
