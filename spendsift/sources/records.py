"""Tokenize file text into numbered records of cells.

Large files are split into record-aligned chunks so that a task never holds all of a file's cells
at once. Chunks of a file on disk are distributed across the cluster. Chunks of a file stored in a
table cell stay in one task, since the value is at most 2 GB and that task has already read it.
"""

from __future__ import annotations

import re
from collections.abc import Callable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    arrow_udf,
    call_function,
    coalesce,
    col,
    concat,
    count,
    get,
    greatest,
    length,
    lit,
    octet_length,
    posexplode_outer,
    regexp_extract_all,
    regexp_replace,
    size,
    split,
    substr,
    transform,
    when,
)

from spendsift.functions.columns import evaluate_once
from spendsift.sources.formats import (
    LINE_BREAK,
    cell_pattern,
    dialect_pattern,
    record_pattern,
)
from spendsift.workspace import materialize

Transform = Callable[[DataFrame], DataFrame]

# Files above this size are split into chunks.
LARGE_FILE_BYTES = 8 * 2**20
# High estimate of a statement line's length, used to convert a chunk size to a record count.
_BYTES_PER_RECORD = 400


class ChunkedFiles(NamedTuple):
    """File chunks with a known dialect: ``delimiter``, ``quote_char``, ``header_text``, ``body``.

    Both DataFrames have one row per chunk, with a zero-based index in ``piece`` and an ``error``
    for unreadable files. In ``local``, a file's chunks are contiguous and ordered within one
    partition; in ``spread``, they may be in any partition. If ``is_exact`` is false, files that
    were not requested may be included.
    """

    local: DataFrame
    spread: DataFrame | None = None
    is_exact: bool = True

    def all_pieces(self) -> DataFrame:
        """Return the union of the ``local`` and ``spread`` chunks."""
        return (
            self.local if self.spread is None else self.local.unionByName(self.spread)
        )

    def explode(self, select_records: Transform) -> DataFrame:
        """Return one row per record, with its ``cells`` and one-based ``source_row`` in the file.

        ``select_records`` receives the tokenized chunks and leaves the records to keep in
        ``records``. A file with no records keeps one row, with a null ``source_row``.
        """
        local_chunks = select_records(tokenize(self.local))
        row_offset = _count_preceding_records(
            col("piece"), greatest(size("records"), lit(0))
        )
        rows = _explode_records(local_chunks.withColumn("_before", row_offset))
        if self.spread is not None:
            spread_rows = _explode_records(
                select_records(tokenize(self.spread)).withColumn("_before", lit(0))
            )
            rows = rows.unionByName(_number_across_chunks(spread_rows))
        return rows.drop("piece")


def split_into_chunks(files: DataFrame, chunk_bytes: int) -> DataFrame:
    """Split each ``body`` over ``chunk_bytes`` into record-aligned chunks, without a shuffle."""
    records_per_chunk = max(1, chunk_bytes // _BYTES_PER_RECORD)
    chunk_pattern = concat(
        lit(r"(?:(?!\z)"),
        dialect_pattern(),
        lit(rf"(?:{LINE_BREAK}|\z)){{1,{records_per_chunk}}}+"),
    )
    split_body = regexp_extract_all("body", chunk_pattern, 0)
    chunks = when(octet_length("body") > chunk_bytes, split_body).otherwise(
        array("body")
    )
    other_columns = (name for name in files.columns if name != "body")
    return files.select(*other_columns, posexplode_outer(chunks).alias("piece", "body"))


def with_header_text(files: DataFrame) -> DataFrame:
    """Add ``header_text``, the body's first record, which every chunk of a file needs."""
    first_record_pattern = concat(lit(r"\A"), dialect_pattern())
    header_text = call_function(
        "regexp_extract", col("body"), first_record_pattern, lit(0)
    )
    return files.withColumn("header_text", header_text)


def tokenize(chunks: DataFrame) -> DataFrame:
    """Split each of the following text columns into cells, if present.

    ``body`` becomes ``records``, ``header_text`` becomes ``header``, and ``lead_line`` becomes
    ``lead_cells``.
    """
    outputs_by_source = {
        "body": ("records", split_records(col("body"))),
        "header_text": ("header", get(split_records(col("header_text")), 0)),
        "lead_line": ("lead_cells", get(split_records(col("lead_line")), 0)),
    }
    output_columns = dict(
        output
        for source, output in outputs_by_source.items()
        if source in chunks.columns
    )
    return evaluate_once(chunks, **output_columns).drop(*outputs_by_source)


def split_records(text: Column) -> Column:
    """Parse text into records, each an array of unquoted cells, using the row's dialect.

    Parsing matches Python's ``csv`` module: an empty line has no cells, and text after a closing
    quote stays in the cell. Null text yields no records.
    """
    # ``from_csv`` won't work here: it needs a constant dialect and width, and parses one record.
    records = regexp_extract_all(
        coalesce(text, lit("")), dialect_pattern(_next_record_pattern), 1
    )
    return transform(records, _split_cells)


def _next_record_pattern(delimiter: str, quote: str) -> str:
    unquoted_pattern = rf"[^{quote}\r\n]*+"
    return rf"(?!\z)({unquoted_pattern}|{record_pattern(delimiter, quote)})(?:{LINE_BREAK}|\z)"


def _split_cells(record: Column) -> Column:
    delimiter = col("delimiter")
    quote = col("quote_char")
    delimited_cell_pattern = dialect_pattern(
        lambda d, q: f"{re.escape(d)}({cell_pattern(d, q)})"
    )
    raw_cells = regexp_extract_all(concat(delimiter, record), delimited_cell_pattern, 1)
    return (
        when(record == "", array())
        .when(record.contains(quote), transform(raw_cells, _unquote))
        .otherwise(split(record, concat(lit("\\"), delimiter)))
    )


def _unquote(cell: Column) -> Column:
    quote = col("quote_char")
    # Each match drops one quote: the opening one, the first of an escaped pair, or the closing one.
    quote_pattern = dialect_pattern(
        lambda _, q: rf"(?s)\A{q}([^{q}]*+)|\G{q}({q}[^{q}]*+|.*+)"
    )
    inner_text = substr(cell, lit(2), length(cell) - 2)
    return (
        when(~cell.startswith(quote), cell)
        .when(cell.endswith(quote) & ~inner_text.contains(quote), inner_text)
        .otherwise(regexp_replace(cell, quote_pattern, lit("$1$2")))
    )


def _explode_records(chunks: DataFrame) -> DataFrame:
    rows = chunks.select("*", posexplode_outer("records").alias("_index", "cells"))
    source_row = col("_before") + col("_index").cast("bigint") + 1
    return rows.withColumn("source_row", source_row).drop(
        "records", "header", "lead_cells", "_index", "_before"
    )


def _count_preceding_records(chunk_index: Column, record_count: Column) -> Column:
    """Count the records in a file's earlier chunks.

    A file's chunks must be contiguous and ordered within one partition.
    """

    # A window function would needlessly shuffle cells that are already co-located.
    @arrow_udf("bigint")
    def running_total(
        batches: Iterator[tuple[pa.Array, pa.Array]],
    ) -> Iterator[pa.Array]:
        total_records = file_offset = 0
        for chunk_indexes, record_counts in batches:
            ends = total_records + np.cumsum(record_counts.to_numpy(), dtype=np.int64)
            starts = ends - record_counts.to_numpy()
            file_offsets = np.maximum.accumulate(
                np.where(chunk_indexes.to_numpy() == 0, starts, file_offset)
            )
            total_records = ends[-1]
            file_offset = file_offsets[-1]
            yield pa.array(starts - file_offsets)

    return running_total.asNondeterministic()(chunk_index, record_count)


def _number_across_chunks(rows: DataFrame) -> DataFrame:
    rows = materialize(rows)
    chunk_keys = ["file_path", "piece"]
    running_count = F.sum("_records").over(
        Window.partitionBy("file_path").orderBy("piece")
    )
    offsets = (
        rows.groupBy(*chunk_keys)
        .agg(count("source_row").alias("_records"))
        .select(*chunk_keys, (running_count - col("_records")).alias("_before"))
    )
    joined = rows.join(offsets, chunk_keys)
    return joined.withColumn("source_row", col("source_row") + col("_before")).drop(
        "_before"
    )
