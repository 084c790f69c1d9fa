"""Text expressions for missing values, whitespace, merchant names, headers and slugs.

Whitespace always means Unicode whitespace, including tabs, line breaks and non-breaking spaces.
"""

from __future__ import annotations

import operator
from collections.abc import Iterable
from functools import reduce

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    btrim,
    find_in_set,
    format_string,
    lit,
    lower,
    nullif,
    octet_length,
    regexp_extract,
    regexp_extract_all,
    regexp_replace,
    replace,
    upper,
    when,
)

from spendsift.functions.columns import ColumnOrName, as_column

# Placeholders that banks and spreadsheets use for missing values.
MISSING_TOKENS = ("", "NA", "N/A", "n/a", "NULL", "null", "NaN", "nan")

# Characters with the Unicode White_Space property.
WHITE_SPACE = (
    "\t\n\v\f\r \x85\xa0\u1680\u2000\u2001\u2002\u2003\u2004\u2005\u2006\u2007\u2008\u2009\u200a"
    "\u2028\u2029\u202f\u205f\u3000"
)

# Shorter words match too many descriptions to be useful as keywords.
MIN_KEYWORD_LETTERS = 4


def is_missing(cell: ColumnOrName) -> Column:
    """Check whether the cell is null or in ``MISSING_TOKENS``. Whitespace is not missing."""
    # ``find_in_set`` is a single call in generated code; ``isin`` emits one comparison per token.
    return ~find_in_set(cell, lit(",".join(MISSING_TOKENS))).eqNullSafe(0)


def all_missing(cells: Iterable[ColumnOrName]) -> Column:
    """Check whether all of the cells are missing."""
    return reduce(operator.and_, map(is_missing, cells))


def present(cell: ColumnOrName) -> Column:
    """Convert missing values to null, leaving other values unchanged."""
    return when(~is_missing(cell), as_column(cell))


def trim(text: ColumnOrName) -> Column:
    """Strip leading and trailing whitespace."""
    return regexp_extract(text, r"(?sU)\S(?:.*\S)?", 0)


def collapse_spaces(text: ColumnOrName) -> Column:
    """Replace each run of whitespace with a single space."""
    return _collapse_to_space(r"\s", text)


def header_name(cell: ColumnOrName) -> Column:
    """Trim and lowercase a header, replacing whitespace with ``_``. Punctuation is preserved."""
    return regexp_replace(lower(trim(cell)), r"(?U)\s+", "_")


def merchant_name(description: ColumnOrName) -> Column:
    """Normalize a description to uppercase, space-separated words, or null if it has no letters.

    Only letters are kept, which removes the parts that vary between a merchant's charges: store
    numbers, reference numbers and punctuation.
    """
    return nullif(F.trim(_collapse_to_space(r"\P{L}", upper(description))), lit(""))


def keyword_candidates(merchant: ColumnOrName) -> Column:
    """Return the distinct words in a merchant name that meet the minimum keyword length."""
    word_pattern = f"[^ ]{{{MIN_KEYWORD_LETTERS},}}+"
    return array_distinct(regexp_extract_all(merchant, lit(word_pattern), 0))


def char_ngrams(text: ColumnOrName, length: Column) -> Column:
    """Return all character n-grams of the given ``length``, from left to right."""
    return regexp_extract_all(text, format_string("(?s)(?=(.{%d}))", length), 1)


def letter_count(text: ColumnOrName) -> Column:
    """Count the Unicode letters in the text."""
    return F.length(regexp_replace(text, r"\P{L}+", ""))


def occurrences(text: ColumnOrName, substring: str) -> Column:
    """Count non-overlapping occurrences of the literal ``substring`` in the text."""
    removed_bytes = octet_length(text) - octet_length(replace(text, lit(substring)))
    return (removed_bytes / len(substring.encode())).cast("int")


def slug(name: ColumnOrName) -> Column:
    """A file-safe form of a group name: ``Goods & Services`` gives ``Goods___Services``."""
    sanitized = btrim(regexp_replace(name, r"[^\p{L}\p{N}._-]", "_"), lit("_"))
    return regexp_replace(sanitized, r"\A\z", "uncategorized")


def _collapse_to_space(char_class: str, text: ColumnOrName) -> Column:
    """Replace each run of ``char_class`` with one space, skipping single spaces for speed."""
    return regexp_replace(text, f"(?U){char_class}(?:{char_class}+|(?<! ))", " ")
