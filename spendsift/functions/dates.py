"""Date parsing for common bank export formats, and calendar month helpers."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    date_from_unix_date,
    floor,
    format_string,
    month,
    pmod,
    regexp_extract,
    regexp_replace,
    substring,
    try_to_date,
    unix_micros,
    when,
    year,
)

from spendsift.functions.columns import ColumnOrName, as_column
from spendsift.functions.text import trim

# Match years from 1678 to 2261. Others, such as 0001 and 9999, are treated as placeholders.
_YEAR = "(2[01][0-9]{2}|22[0-5][0-9]|226[01]|1[7-9][0-9]{2}|16[89][0-9]|167[89])"
_NUMBER = "([0-9]{1,2})"
_TIME = "(?:[ T](?:[01][0-9]|2[0-3]):[0-5][0-9]:[0-5][0-9])?"
_MONTH_DAY = rf"(0?[1-9]|1[0-2])(?<afterMonth>[/-]){_NUMBER}\k<afterMonth>"
_DAY_MONTH = rf"{_NUMBER}(?<afterDay>[/-]){_NUMBER}\k<afterDay>"
_YEAR_FIRST = f"{_YEAR}-([0-9]{{2}})-([0-9]{{2}}){_TIME}"


def _anchor_pattern(pattern: str) -> str:
    return rf"(?U)\A\s*+(?:{pattern})\s*+\z"


_NUMERIC_DATE_PATTERN = _anchor_pattern(
    f"(?:{_MONTH_DAY}|{_DAY_MONTH}){_YEAR}|{_YEAR_FIRST}"
)
# Capture groups from unmatched alternatives expand to empty strings.
_YMD_REPLACEMENT = "$7$8-$1$6$9-$3$4$10"
_DAY_MONTH_YEAR_PATTERN = _anchor_pattern(_DAY_MONTH + _YEAR)
_NAMED_MONTH_PATTERN = _anchor_pattern(
    f"(?:[A-Za-z]{{3}} {_NUMBER},|{_NUMBER} [A-Za-z]{{3}}) {_YEAR}"
)

_MICROSECONDS_PER_DAY = 86_400_000_000


def parse_date(cell: ColumnOrName) -> Column:
    """Parse a date string, returning null instead of raising on invalid input.

    Supported formats are ``2024-01-05`` with an optional time, ``1/5/2024`` or ``1-5-2024``
    (month first unless that is impossible), ``Jan 5, 2024`` and ``5 Jan 2024``. Values are
    checked against a regex before conversion because a failed conversion is far more expensive.
    """
    cell = as_column(cell)
    numeric_date = regexp_replace(
        cell, _NUMERIC_DATE_PATTERN, _YMD_REPLACEMENT
    ).try_cast("date")
    month_first, day_first = (
        try_to_date(trim(cell), fmt) for fmt in ("MMM d, yyyy", "d MMM yyyy")
    )
    named_month_date = when(cell.contains(","), month_first).otherwise(day_first)
    return when(cell.rlike(_NUMERIC_DATE_PATTERN), numeric_date).when(
        cell.rlike(_NAMED_MONTH_PATTERN), named_month_date
    )


def extract_day_month_parts(cell: ColumnOrName) -> tuple[Column, Column]:
    """Extract the first two numbers of a date like ``13/01/2024``, or nulls for other formats."""
    date_str = when(as_column(cell).rlike(_DAY_MONTH_YEAR_PATTERN), as_column(cell))
    first, second = (
        regexp_extract(date_str, _DAY_MONTH_YEAR_PATTERN, group) for group in (1, 3)
    )
    return first.cast("int"), second.cast("int")


def month_key(date: ColumnOrName) -> Column:
    """Format a date as ``YYYY-MM``."""
    return substring(as_column(date).cast("string"), 1, 7)


def month_index(date: ColumnOrName) -> Column:
    """Return the number of months since January of year 0, for month arithmetic."""
    return year(date) * 12 + month(date) - 1


def month_index_to_key(index: ColumnOrName) -> Column:
    """Format a ``month_index`` value as ``YYYY-MM``."""
    index = as_column(index)
    return format_string("%04d-%02d", floor(index / 12), index % 12 + 1)


def utc_date(timestamp: ColumnOrName) -> Column:
    """Return the UTC date of a timestamp, regardless of the session time zone."""
    epoch_micros = unix_micros(timestamp)
    midnight_micros = epoch_micros - pmod(epoch_micros, _MICROSECONDS_PER_DAY)
    return date_from_unix_date(
        F.round(midnight_micros / _MICROSECONDS_PER_DAY).cast("int")
    )
