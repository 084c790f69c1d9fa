"""Read files of any size in parallel, using byte ranges aligned to record boundaries.

A line break may fall inside a quoted cell, which a task cannot detect from its own range alone.
Each task therefore evaluates both initial states, outside and inside quotes, computing where its
first record starts and whether the range ends inside quotes. Chaining these small summaries in
file order resolves every boundary exactly.
"""

from __future__ import annotations

import re

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_and,
    call_function,
    coalesce,
    col,
    concat,
    count_if,
    explode,
    floor,
    greatest,
    is_valid_utf8,
    lag,
    last,
    lead,
    length,
    lit,
    nullif,
    octet_length,
    pmod,
    row_number,
    sequence,
    when,
)

from spendsift.functions.columns import union_by_name
from spendsift.sources.file_access import (
    FileSystemPool,
    estimate_task_count,
    with_file_bytes,
)
from spendsift.sources.formats import (
    LINE_BREAK,
    UTF_8,
    decode,
    decode_with_fallback,
    dialect_pattern,
)
from spendsift.sources.records import Transform, with_header_text
from spendsift.workspace import materialize

# Initial sample size for dialect detection. The sample grows until it covers the full header.
_HEAD_BYTES = 2**20
_LOOK_AHEAD_BYTES = 64 * 2**10


def read_in_chunks(
    listing: DataFrame, add_dialect: Transform, fallback_encoding: str, chunk_bytes: int
) -> DataFrame:
    """Read files listed by ``file_path`` and ``size_bytes`` into chunks for ``ChunkedFiles``."""
    last_chunk_index = floor((col("size_bytes") - 1) / chunk_bytes).cast("int")
    start = col("piece").cast("bigint") * chunk_bytes
    ranges = listing.withColumn(
        "piece", explode(sequence(lit(0), last_chunk_index))
    ).select(
        "file_path", "piece", start.alias("start"), (start + chunk_bytes).alias("end")
    )
    num_tasks = estimate_task_count(
        listing.sparkSession, listing.agg(F.sum("size_bytes")).first()[0]
    )

    def read_spans(spans: DataFrame) -> DataFrame:
        return with_file_bytes(spans, _read_lines, num_tasks)

    all_valid_utf8 = bool_and(is_valid_utf8(col("file_bytes").cast("string"))).alias(
        "is_utf8"
    )
    pending = (
        read_spans(ranges)
        .groupBy("file_path")
        .agg(all_valid_utf8, F.max("end").alias("size_bytes"))
    )
    is_utf8 = col("encoding") == UTF_8
    body_start = col("end") - when(is_utf8, octet_length("body")).otherwise(
        length("body")
    )
    has_full_header = length("header_text") < length("body")
    reached_eof = col("asked_for") >= col("size_bytes")
    status_columns = {
        "body_start": body_start,
        "complete": has_full_header | reached_eof,
    }
    dialect_dfs, head_bytes = [], _HEAD_BYTES
    while not dialect_dfs or not pending.isEmpty():
        samples = read_spans(
            pending.select(
                "*", _offset_column(0, "start"), _offset_column(head_bytes, "end")
            )
        )
        samples = samples.select("*", _offset_column(head_bytes, "asked_for"))
        samples = with_header_text(add_dialect(decode(samples, fallback_encoding)))
        samples = materialize(
            samples.withColumns(status_columns).drop(
                "start", "end", "asked_for", "body"
            )
        )
        dialect_dfs.append(samples.filter("complete").drop("complete", "size_bytes"))
        truncated = samples.filter(~col("complete"))
        pending = truncated.select("file_path", is_utf8.alias("is_utf8"), "size_bytes")
        head_bytes *= 4
    dialects = union_by_name(dialect_dfs)

    clamped_bounds = {
        bound: greatest(bound, "body_start") for bound in ("start", "end")
    }
    line_ranges = read_spans(
        ranges.join(dialects, "file_path").withColumns(clamped_bounds)
    )
    spans = _align_spans_to_records(materialize(_summarize_quote_state(line_ranges)))
    chunks = read_spans(spans.join(dialects, "file_path"))
    body = decode_with_fallback(col("file_bytes"), is_utf8, fallback_encoding)
    return chunks.withColumn("body", body).drop(
        "start", "end", "body_start", "file_bytes"
    )


def _summarize_quote_state(line_ranges: DataFrame) -> DataFrame:
    """Summarize each line-aligned range for both initial states: outside and inside quotes."""
    # Latin-1 maps each byte to one character, so string lengths can be used as byte offsets.
    text_from_outside = F.decode("file_bytes", "ISO-8859-1")
    text_from_inside = concat("quote_char", text_from_outside)

    def terminated_length(text: Column, quantifier: str) -> Column:
        terminated_records_pattern = concat(
            lit(r"\A(?:"), dialect_pattern(), lit(f"{LINE_BREAK}){quantifier}")
        )
        return length(
            call_function("regexp_extract", text, terminated_records_pattern, lit(0))
        )

    first_record_length = nullif(terminated_length(text_from_inside, "?+"), lit(0))
    return line_ranges.select(
        "file_path",
        "piece",
        "start",
        "end",
        (terminated_length(text_from_outside, "*+") < length(text_from_outside)).alias(
            "open_from_outside"
        ),
        (terminated_length(text_from_inside, "*+") < length(text_from_inside)).alias(
            "open_from_inside"
        ),
        (col("start") + first_record_length - 1).alias("start_from_inside"),
    )


def _align_spans_to_records(summaries: DataFrame) -> DataFrame:
    """Chain each file's quote-state summaries into spans that start on record boundaries."""
    file_window = Window.partitionBy("file_path").orderBy("piece")
    open_from_outside = col("open_from_outside")
    open_from_inside = col("open_from_inside")
    # A range either preserves the quote state, flips it, or resets it to a fixed value.
    flip_count = count_if(open_from_outside & ~open_from_inside).over(file_window)
    reset_state = when(
        open_from_outside == open_from_inside,
        open_from_outside.cast("int") - col("flips"),
    )
    last_reset_state = coalesce(
        last(reset_state, ignorenulls=True).over(file_window), lit(0)
    )
    start = when(
        lag("ends_open", default=False).over(file_window), col("start_from_inside")
    )
    return (
        summaries.withColumn("flips", flip_count)
        .withColumn("file_end", F.max("end").over(Window.partitionBy("file_path")))
        .withColumn("ends_open", pmod(last_reset_state + col("flips"), 2) == 1)
        .withColumn("start", start.otherwise(col("start")))
        .filter(col("start").isNotNull())
        .withColumn("end", coalesce(lead("start").over(file_window), "file_end"))
        .filter((col("end") > col("start")) | (col("end") == col("file_end")))
        .select(
            "file_path",
            (row_number().over(file_window) - 1).alias("piece"),
            "start",
            "end",
        )
    )


def _read_lines(file_systems: FileSystemPool, span: dict) -> dict:
    """Advance the span's ``start`` and ``end`` to line boundaries and read its bytes."""
    with file_systems.open(span["file_path"]) as file:
        # Don't advance body_start: after a BOM, it starts a line with no preceding line break.
        start, end = (
            (
                offset
                if offset == span.get("body_start")
                else _find_line_start(file, offset)
            )
            for offset in (span["start"], span["end"])
        )
        return {
            "start": start,
            "end": end,
            "file_bytes": file.read_at(end - start, start),
        }


def _find_line_start(file: pa.NativeFile, offset: int) -> int:
    """Return the first line start at or after ``offset``, or the file size if there is none."""
    size = file.size()
    while 0 < offset < size:
        buffer = file.read_at(min(_LOOK_AHEAD_BYTES + 1, size - offset + 1), offset - 1)
        line_break = re.search(LINE_BREAK.encode(), buffer)
        if line_break and line_break.start() < _LOOK_AHEAD_BYTES:
            return offset - 1 + line_break.end()
        offset += _LOOK_AHEAD_BYTES
    return min(offset, size)


def _offset_column(value: int, name: str) -> Column:
    return lit(value).cast("bigint").alias(name)
