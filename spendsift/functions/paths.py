"""File path expressions. Paths are literal strings, with no globbing or URL decoding."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    call_function,
    lit,
    regexp_extract,
    size,
    split,
    substring_index,
    transform,
)

from spendsift.functions.columns import ColumnOrName, as_column


def is_csv_name(path: ColumnOrName) -> Column:
    """Check whether the trimmed path ends in ``.csv`` (case-insensitive)."""
    return as_column(path).rlike(r"(?U)\.[cC][sS][vV]\s*\z")


def folder_of(path: ColumnOrName) -> Column:
    """Return the parent directory (text before the last slash), or an empty string if none."""
    return regexp_extract(path, r"(?s)\A(.*)/", 1)


def path_basename(path: ColumnOrName) -> Column:
    """Return the basename (text after the last slash)."""
    return substring_index(path, "/", -1)


def folders_above(path: ColumnOrName) -> Column:
    """Return all ancestor directories, e.g. ``a`` and ``a/b`` for ``a/b/c.csv``."""
    parts = split(path, "/")
    dir_parts = F.slice(parts, 1, size(parts) - 1)

    def get_ancestor_path(_: Column, depth: Column) -> Column:
        return call_function("substring_index", as_column(path), lit("/"), depth + 1)

    return transform(dir_parts, get_ancestor_path)
