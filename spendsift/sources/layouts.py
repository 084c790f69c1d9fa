"""Map statement columns to roles by header name."""

from __future__ import annotations

import re
from collections.abc import Iterable, Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array_intersect,
    array_position,
    coalesce,
    col,
    get,
    lit,
    struct,
)

from spendsift.functions.columns import text_array
from spendsift.functions.text import present

# The normalized header names that banks use for each role, in order of preference.
ROLE_ALIASES = {
    "transaction_date": ("transaction_date",),
    "posted_date": ("posted_date",),
    "entry_date": ("date",),
    "description": ("description", "details", "payee", "memo"),
    "memo": ("memo",),
    "debit": ("debit", "withdrawal", "outflow"),
    "credit": ("credit", "deposit", "inflow"),
    "amount": ("amount", "amt", "value", "transaction_amount"),
}

# Each row's bank label is the first non-blank value among these columns.
LABEL_ALIASES = ("category", "categories", "cat", "type")

# The roles used to identify expense rows and their descriptions.
KEY_ROLES = ("description", "debit", "credit", "amount")


def first_matching_header(header_names: Column, candidates: Sequence[str]) -> Column:
    """Return the first of ``candidates`` found in the header, or null if none match."""
    return get(array_intersect(text_array(candidates), header_names), 0)


def find_column_index(header_names: Column, name: Column | str) -> Column:
    """Return the zero-based index of the first column with this name; -1 or null if absent."""
    return (array_position(header_names, name) - 1).cast("int")


def resolve_role_indexes(
    header_names: Column, role_names: Mapping[str, Sequence[str]] = ROLE_ALIASES
) -> Column:
    """Return a struct with the header index of each role column and each label column."""
    headers = {
        role: first_matching_header(header_names, aliases)
        for role, aliases in role_names.items()
    }
    headers.update((label, label) for label in LABEL_ALIASES)
    return struct(
        *(
            find_column_index(header_names, name).alias(role)
            for role, name in headers.items()
        )
    )


def cells_by_role(cells: Column, role_indexes: Column) -> dict[str, Column]:
    """Return a record's cell for each role, plus ``bank_label``; null if blank or absent."""
    role_cells = {
        name: present(get(cells, role_indexes[name]))
        for name in (*ROLE_ALIASES, *LABEL_ALIASES)
    }
    bank_label = coalesce(*(role_cells.pop(name) for name in LABEL_ALIASES))
    return {**role_cells, "bank_label": bank_label}


def normalize_headers(table: DataFrame) -> DataFrame:
    """Trim and lowercase column names, replacing each run of whitespace with ``_``."""
    return table.toDF(
        *(re.sub(r"\s+", "_", name.strip()).lower() for name in table.columns)
    )


def bind_roles(
    table: DataFrame,
    keep: Sequence[str] = ("source_dir", "source_file", "source_row"),
    role_names: Mapping[str, Sequence[str]] = ROLE_ALIASES,
) -> DataFrame:
    """Convert a table with bank-specific column names to statement rows of string cells.

    Use this for exports that are already tables, in Parquet or a catalog. ``keep`` lists the
    pass-through columns. Raises ``ValueError`` if no column matches the description role.
    """
    header_names = normalize_headers(table).columns
    if not set(role_names["description"]) & set(header_names):
        raise ValueError(f"None of these columns holds a description: {table.columns}")

    def resolve_column(candidates: Iterable[str]) -> Column:
        matches = (
            col(f"c{header_names.index(name)}")
            for name in candidates
            if name in header_names
        )
        return next(matches, lit(None))

    labels = (present(resolve_column([name]).cast("string")) for name in LABEL_ALIASES)
    return table.toDF(*(f"c{index}" for index in range(len(header_names)))).select(
        *(resolve_column([name]).alias(name) for name in keep if name in header_names),
        *(
            resolve_column(aliases).cast("string").alias(role)
            for role, aliases in role_names.items()
        ),
        coalesce(*labels).alias("bank_label"),
    )
