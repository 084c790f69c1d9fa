"""Detect each file's encoding and CSV dialect using column expressions over a table of files.

Spark's CSV reader supports one dialect and one column order per scan. These vary by folder in an
archive, so the dialect is stored per row, in columns alongside the file's text.
"""

from __future__ import annotations

import json
import re
from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    from_json,
    greatest,
    is_valid_utf8,
    length,
    lit,
    ltrim,
    map_from_arrays,
    raise_error,
    regexp_count,
    regexp_extract,
    replace,
    startswith,
    struct,
    substr,
    substring,
    translate,
    try_element_at,
    when,
)

from spendsift.functions.text import occurrences

UTF_8 = "utf-8-sig"
FALLBACK_ENCODING = "mac_roman"

# Dialect candidates, in tie-breaking order.
DELIMITERS = (",", ";", "\t", "|")
QUOTES = ('"', "'")
LINE_ENDINGS = {"\r\n": "CRLF", "\n": "LF", "\r": "CR"}

# Number of characters sampled from the start of a file to detect the quote character.
QUOTE_SAMPLE_SIZE = 4096

LINE_BREAK = r"(?:\r\n|\r|\n)"

_DELIMITER_OR_QUOTE_PATTERN = "[" + "".join(DELIMITERS + QUOTES) + "]"
_FILLER_PATTERN = rf"[{_DELIMITER_OR_QUOTE_PATTERN}[\s&&[^\r\n]]]*+"
_TITLE_PATTERN = (
    f"{_DELIMITER_OR_QUOTE_PATTERN}*+".join("table ") + rf"{_FILLER_PATTERN}[^\r\n]++"
)
# Matches blank lines and spreadsheet titles, such as "Table 1;;", above the header.
_PREAMBLE_PATTERN = (
    rf"(?iU)\A(?:{_FILLER_PATTERN}(?:{_TITLE_PATTERN})?+(?:{LINE_BREAK}|\z))*+"
)


def cell_pattern(delimiter: str, quote: str) -> str:
    """Return a Java- and Python-compatible regex matching one cell, including its quotes.

    A quoted section extends to its closing quote, or to the end of the text if unterminated.
    """
    delimiter = re.escape(delimiter)
    return (
        rf"(?:{quote}(?:[^{quote}]++|{quote}{quote})*+{quote}?+)?+[^{delimiter}\r\n]*+"
    )


def record_pattern(delimiter: str, quote: str) -> str:
    """Return a Java- and Python-compatible regex matching one record without its line ending."""
    cell_regex = cell_pattern(delimiter, quote)
    return f"{cell_regex}(?:{re.escape(delimiter)}{cell_regex})*+"


def dialect_pattern(
    build_pattern: Callable[[str, str], str] = record_pattern,
) -> Column:
    """Return the ``build_pattern`` regex for each row's ``delimiter`` and ``quote_char``."""
    patterns = {
        d + quote: build_pattern(d, quote) for d in DELIMITERS for quote in QUOTES
    }
    patterns_by_dialect = from_json(lit(json.dumps(patterns)), "map<string,string>")
    return patterns_by_dialect[concat("delimiter", "quote_char")]


def decode_single_byte(content: Column, encoding: str) -> Column:
    """Decode bytes in any single-byte encoding Python supports; Spark supports only Latin-1."""
    high_bytes = bytes(range(128, 256))
    latin1_chars, target_chars = (
        high_bytes.decode(codec, "replace") for codec in ("latin-1", encoding)
    )
    return translate(F.decode(content, "ISO-8859-1"), latin1_chars, target_chars)


def decode_with_fallback(
    content: Column, is_utf8: Column, fallback_encoding: str
) -> Column:
    """Decode bytes as UTF-8 where ``is_utf8`` is true, otherwise with the fallback encoding."""
    fallback_text = decode_single_byte(content, fallback_encoding)
    return when(is_utf8, content.cast("string")).otherwise(fallback_text)


def decode(files: DataFrame, fallback_encoding: str = FALLBACK_ENCODING) -> DataFrame:
    """Replace ``file_bytes`` with ``encoding`` and ``file_text``, stripping any UTF-8 BOM.

    A file is treated as UTF-8 only if its entire content is valid UTF-8. When rows hold only the
    start of a file, supply the whole-file result in the optional ``is_utf8`` column.
    """
    content = col("file_bytes")
    if "is_utf8" not in files.columns:
        files = files.withColumn("is_utf8", is_valid_utf8(content.cast("string")))
    is_utf8 = col("is_utf8")
    has_bom = is_utf8 & startswith(content, lit("﻿".encode()))
    without_bom = substr(content, when(has_bom, 4).otherwise(1))
    decoded_columns = {
        "encoding": when(is_utf8, UTF_8).when(~is_utf8, fallback_encoding),
        "file_text": decode_with_fallback(without_bom, is_utf8, fallback_encoding),
    }
    return files.withColumns(decoded_columns).drop("file_bytes", "is_utf8")


def detect_dialect(files: DataFrame) -> DataFrame:
    """Replace ``file_text`` with dialect columns and ``body``, the text after the preamble.

    ``lead_line`` is the first line that is neither blank nor a title. The delimiter is the most
    frequent candidate in that line. The single quote is chosen as the quote character only if it
    opens more cells than the double quote does.
    """
    text = col("file_text")
    ending_names = map_from_arrays(
        lit(list(LINE_ENDINGS)), lit(list(LINE_ENDINGS.values()))
    )
    return (
        files.withColumn("preamble", regexp_extract(text, _PREAMBLE_PATTERN, 0))
        .withColumn("body", substr(text, length("preamble") + 1))
        .withColumn("lead_line", regexp_extract("body", r"\A[^\r\n]*+", 0))
        .withColumn("delimiter", _most_frequent_delimiter(col("lead_line")))
        .withColumns(
            {
                "quote_char": _detect_quote_char(
                    when(col("body") != "", text), col("delimiter")
                ),
                "line_ending": try_element_at(
                    ending_names, regexp_extract(text, LINE_BREAK, 0)
                ),
                "lines_skipped": regexp_count("preamble", lit(LINE_BREAK)).cast(
                    "bigint"
                ),
            }
        )
        .drop("file_text", "preamble")
    )


def plain_dialect(files: DataFrame) -> DataFrame:
    """Apply a fixed dialect of commas and double quotes, in place of ``detect_dialect``.

    These files are not covered by a load report, so an unreadable file raises an error.
    """
    read_error = raise_error(concat(lit("Cannot read "), "file_path"))
    dialect_columns = {
        "delimiter": lit(","),
        "quote_char": lit('"'),
        "body": ltrim(coalesce("file_text", read_error), lit("\r\n")),
    }
    return files.withColumns(dialect_columns).drop("file_text")


def _most_frequent_delimiter(line: Column) -> Column:
    """Return the candidate delimiter that occurs most often in the line."""
    scores = (
        struct(
            occurrences(line, delimiter).alias("count"),
            lit(-rank).alias("rank"),
            lit(delimiter).alias("delimiter"),
        )
        for rank, delimiter in enumerate(DELIMITERS)
    )
    return greatest(*scores)["delimiter"]


def _detect_quote_char(text: Column, delimiter: Column) -> Column:
    """Return the quote character that most often starts a line or follows the delimiter."""
    double_quote, single_quote = QUOTES
    sample = substring(text, 1, QUOTE_SAMPLE_SIZE)
    # Counting is expensive, so skip the common case where no single quote could start a cell.
    sample = when(
        sample.rlike(rf"{single_quote}(?<![^{''.join(DELIMITERS)}\r\n]{single_quote})"),
        sample,
    )
    marker = lit("\n")
    normalized = concat(
        marker, replace(replace(sample, delimiter, marker), lit("\r"), marker)
    )
    is_single_quoted = occurrences(normalized, "\n" + single_quote) > occurrences(
        normalized, "\n" + double_quote
    )
    return when(is_single_quoted, single_quote).otherwise(double_quote)
