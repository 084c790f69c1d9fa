"""Read headerless statement files, whose columns are identified only by position."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    concat,
    count,
    explode,
    get,
    lit,
    posexplode,
    sequence,
    size,
    struct,
    when,
)

from spendsift.functions.dates import parse_date
from spendsift.functions.money import parse_money, total
from spendsift.functions.text import letter_count, present
from spendsift.operators.skew import salted_join
from spendsift.sources.archives import Archive, with_lineage
from spendsift.sources.formats import detect_dialect
from spendsift.sources.statements import (
    NO_HEADER,
    STATEMENT_COLUMNS,
    has_a_value,
    with_header_status,
    filter_requested_files,
)
from spendsift.workspace import materialize

COLUMN_PREFIX = "col_"


def headerless_records(archive: Archive) -> DataFrame:
    """Return ``file_path``, ``source_row`` and ``cells`` for each non-blank headerless record."""

    def select_non_blank_records(chunks: DataFrame) -> DataFrame:
        headerless_chunks = with_header_status(chunks).filter(
            col("status") == NO_HEADER
        )
        non_blank_records = F.filter("records", has_a_value).alias("records")
        return headerless_chunks.select("file_path", "piece", non_blank_records)

    files = archive.open(detect_dialect)
    records = files.explode(select_non_blank_records).filter(
        col("source_row").isNotNull()
    )
    return filter_requested_files(records, files, archive)


def explode_cells_by_position(records: DataFrame) -> DataFrame:
    """Return one row per cell, with positional column names ``col_1``, ``col_2``, ...

    Short records are padded with nulls to the width of the file's widest record.
    """
    records = materialize(records)
    widths = records.groupBy("file_path").agg(F.max(size("cells")).alias("width"))
    column_index = col("place")
    return (
        salted_join(records, widths, ["file_path"], ["source_row"])
        .withColumn("place", explode(sequence(lit(0), col("width") - 1)))
        .select(
            "file_path",
            "source_row",
            column_name(column_index).alias("column_name"),
            present(get("cells", column_index)).alias("cell"),
        )
    )


def assign_roles(records: DataFrame, role_columns: Mapping[str, str]) -> DataFrame:
    """Build statement rows from a role-to-column mapping such as ``{"amount": "col_2", ...}``."""
    cell_roles = STATEMENT_COLUMNS[3:]
    if unknown_roles := set(role_columns) - set(cell_roles):
        raise ValueError(
            f"Unknown roles {sorted(unknown_roles)}; choose from {cell_roles}."
        )
    indexes = {
        role: int(name.removeprefix(COLUMN_PREFIX)) - 1
        for role, name in role_columns.items()
    }
    cells = {role: present(get("cells", indexes.get(role, -1))) for role in cell_roles}
    return with_lineage(records).withColumns(cells).select(*STATEMENT_COLUMNS)


def infer_column_indexes(
    records: DataFrame, group_keys: Sequence[str] = ("file_path",)
) -> DataFrame:
    """Infer each group's ``date``, ``money`` and ``description`` column indexes from its values.

    Roles are assigned in order: most valid dates, most valid amounts with a decimal point, most
    letters. Ties go to the leftmost column, and a role with no matching values is null.
    """
    cell = col("cell")
    scores = (
        records.select(*group_keys, posexplode("cells").alias("place", "cell"))
        .groupBy(*group_keys, "place")
        .agg(
            count("*").alias("records"),
            count(parse_date(cell)).alias("date"),
            count(when(cell.contains("."), parse_money(cell))).alias("money"),
            total(letter_count(present(cell))).alias("description"),
        )
    )
    roles = ("date", "money", "description")
    is_unassigned = lit(True)
    for role in roles:
        sort_key = when(is_unassigned & (col(role) > 0), struct(-col(role), "place"))
        best_index = F.min(sort_key).over(Window.partitionBy(*group_keys))["place"]
        scores = scores.withColumn(role, best_index)
        is_unassigned &= ~col("place").eqNullSafe(col(role))
    return scores.groupBy(*group_keys).agg(
        *(F.max(name).alias(name) for name in ("records", *roles))
    )


def column_name(index: Column) -> Column:
    """Return the positional column name for a zero-based index."""
    return concat(lit(COLUMN_PREFIX), (index + 1).cast("string"))
