"""Parse raw bank exports into a single table of string columns, with a per-file load report."""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    coalesce,
    col,
    exists,
    get,
    lit,
    size,
    struct,
    transform,
    when,
)

from spendsift.functions.columns import evaluate_once
from spendsift.functions.dates import parse_date
from spendsift.functions.money import parse_money
from spendsift.functions.text import header_name, is_missing, present
from spendsift.schema import SOURCE_KEYS
from spendsift.sources.archives import Archive, filter_csv_files, with_lineage
from spendsift.sources.formats import FALLBACK_ENCODING, decode, detect_dialect
from spendsift.sources.layouts import (
    KEY_ROLES,
    ROLE_ALIASES,
    cells_by_role,
    first_matching_header,
    find_column_index,
    resolve_role_indexes,
)
from spendsift.sources.records import (
    ChunkedFiles,
    Transform,
    tokenize,
    with_header_text,
)
from spendsift.workspace import materialize

LOADED = "loaded"
NO_HEADER = "no_header"

STATEMENT_COLUMNS = (
    "source_dir",
    "source_file",
    "source_row",
    "transaction_date",
    "posted_date",
    "entry_date",
    "description",
    "bank_label",
    "debit",
    "credit",
    "amount",
)

# Text columns shown alongside the description in detail tables, under their original names.
AUXILIARY_COLUMNS = ("details", "payee")
# Roles shown in detail tables only when the source column name matches the role name.
DISPLAY_ROLES = ("description", "debit", "amount")


class LoadResult(NamedTuple):
    """The parsed ``rows``, the requested ``sources`` and the load ``report``.

    Only rows that belong to ``sources`` should be used. In addition to the statement columns, each
    row has ``memo``, the ``AUXILIARY_COLUMNS`` and ``under_own_name``, which flags for each of the
    ``DISPLAY_ROLES`` whether the row has a value in a source column of that name.
    ``report`` has the ``file_path``, ``status``, ``rows_read`` and ``error`` of each requested file.
    """

    rows: DataFrame
    sources: DataFrame
    report: DataFrame


def profile_files(
    files: DataFrame, fallback_encoding: str = FALLBACK_ENCODING
) -> DataFrame:
    """Detect the encoding, dialect, header and ``status`` of each readable CSV file in ``files``."""
    readable = filter_csv_files(files).filter(col("file_bytes").isNotNull())
    dialects = with_header_text(detect_dialect(decode(readable, fallback_encoding)))
    return with_header_status(tokenize(dialects.drop("body")))


def resolve_roles(profiles: DataFrame) -> DataFrame:
    """Resolve each key role's column for files with a header, and join the header names with ``|``."""
    names = col("header_names")
    roles = {
        f"{role}_column": first_matching_header(names, ROLE_ALIASES[role])
        for role in KEY_ROLES
    }
    return profiles.filter(col("has_header") & col("header").isNotNull()).withColumns(
        {"header_names": array_join(names, "|"), "column_count": size(names), **roles}
    )


def with_header_status(tokenized: DataFrame) -> DataFrame:
    """Add ``has_header``, ``header_names`` and the file's load ``status``.

    A leading line that contains an amount or a date is treated as a transaction, not a header.
    """
    has_amount_or_date = exists(
        "lead_cells",
        lambda cell: parse_money(cell).isNotNull() | parse_date(cell).isNotNull(),
    )
    with_headers = evaluate_once(
        tokenized,
        has_header=coalesce(~has_amount_or_date, lit(True)),
        header_names=transform("header", lambda cell: header_name(cell)),
    )
    description = first_matching_header(
        col("header_names"), ROLE_ALIASES["description"]
    )
    status = (
        when(col("lines_skipped").isNull(), "unreadable")
        .when(col("header").isNull(), "empty")
        .when(~col("has_header"), NO_HEADER)
        .when(description.isNull(), "no_description")
        .otherwise(LOADED)
    )
    return with_headers.withColumn("status", status)


def scan_statements(archive: Archive) -> DataFrame:
    """Read every file that has a description column, mapping its cells to string columns by role.

    The format is detected per file. Title lines, blank records and repeated headers are dropped.
    Short records are padded and long ones truncated. Missing cells are null; others are not trimmed.
    """
    files = archive.open(detect_dialect)
    rows = filter_requested_files(_rows(_scan(files)), files, archive)
    return rows.select(*STATEMENT_COLUMNS, "memo", *AUXILIARY_COLUMNS, "file_path")


def load_statements(
    archive: Archive,
    requested: DataFrame | None = None,
    persist: Transform = materialize,
) -> LoadResult:
    """Read the ``requested`` files once to produce both their rows and the load report.

    A bad file never fails the load. ``persist`` materializes the parsed rows, which are reused by
    both sign convention detection and the report.
    """
    requested = persist(archive.requested()) if requested is None else requested
    scanned = persist(_scan(archive.open(detect_dialect, requested)))
    sources = with_lineage(requested).select(*SOURCE_KEYS)
    return LoadResult(_rows(scanned), sources, _build_load_report(requested, scanned))


def load_report(archive: Archive) -> DataFrame:
    """Return only the ``load_statements`` report, without materializing the parsed rows."""
    requested = materialize(archive.requested())
    return _build_load_report(requested, _scan(archive.open(detect_dialect, requested)))


def audit_repairs(archive: Archive) -> DataFrame:
    """Count the records repaired or dropped while parsing each successfully loaded file."""
    files = archive.open(detect_dialect)
    chunks = with_header_status(tokenize(files.all_pieces()))
    transactions = col("kept")
    width = size("header")
    initial_header_count = (col("piece") == 0).cast("int")
    header_count = size(F.filter("records", _is_repeated_header))

    def has_truncated_value(record: Column) -> Column:
        return has_a_value(F.slice(record, width + 1, size(record)))

    counts = {
        "records": size("records") - initial_header_count,
        "repeated_headers": header_count - initial_header_count,
        "blank_records": size("records") - header_count - size(transactions),
        "kept": size(transactions),
        "padded": size(F.filter(transactions, lambda record: size(record) < width)),
        "truncated": size(F.filter(transactions, lambda record: size(record) > width)),
        "lossy": size(F.filter(transactions, has_truncated_value)),
    }
    audit = (
        chunks.filter(col("status") == LOADED)
        .withColumn("kept", F.filter("records", _is_transaction))
        .groupBy("file_path", "lines_skipped")
        .agg(*(F.sum(count).alias(name) for name, count in counts.items()))
    )
    return filter_requested_files(audit, files, archive)


def filter_requested_files(
    df: DataFrame, files: ChunkedFiles, archive: Archive
) -> DataFrame:
    """Filter ``df``, which is derived from ``files``, to the rows that belong to a requested file."""
    return (
        df if files.is_exact else df.join(archive.requested(), "file_path", "left_semi")
    )


def has_a_value(record: Column) -> Column:
    """Return whether the record has at least one non-missing cell."""
    return exists(record, lambda cell: ~is_missing(cell))


def _scan(files: ChunkedFiles) -> DataFrame:
    """Return one row per transaction, or one row with a null ``source_row`` for a file with none."""

    def select_transactions(chunks: DataFrame) -> DataFrame:
        transactions = when(
            col("status") == LOADED, F.filter("records", _is_transaction)
        )
        names = col("header_names")
        column_indexes = (
            find_column_index(names, name).alias(name)
            for name in (*AUXILIARY_COLUMNS, *DISPLAY_ROLES)
        )
        return with_lineage(with_header_status(chunks)).select(
            "file_path",
            *SOURCE_KEYS,
            "piece",
            "status",
            "error",
            resolve_role_indexes(names).alias("places"),
            struct(*column_indexes).alias("named"),
            transactions.alias("records"),
        )

    def get_cell(name: str) -> Column:
        return present(get("cells", col("named")[name]))

    name_match_flags = struct(
        *(get_cell(role).isNotNull().alias(role) for role in DISPLAY_ROLES)
    )
    columns = cells_by_role(col("cells"), col("places"))
    columns |= {name: get_cell(name) for name in AUXILIARY_COLUMNS} | {
        "under_own_name": name_match_flags
    }
    return (
        files.explode(select_transactions)
        .withColumns(columns)
        .drop("cells", "places", "named")
    )


def _rows(scanned: DataFrame) -> DataFrame:
    return scanned.filter(col("source_row").isNotNull()).drop("status", "error")


def _build_load_report(requested: DataFrame, scanned: DataFrame) -> DataFrame:
    rows_read = F.count("source_row").alias("rows_read")
    file_stats = scanned.groupBy("file_path", "status", "error").agg(rows_read)
    report = requested.select("file_path").join(file_stats, "file_path", "left")
    report = report.select("file_path", "status", "rows_read", "error")
    return report.fillna({"status": "missing", "rows_read": 0})


def _truncate_to_header_width(record: Column) -> Column:
    return F.slice(record, 1, size("header"))


def _is_repeated_header(record: Column) -> Column:
    return _truncate_to_header_width(record) == col("header")


def _is_transaction(record: Column) -> Column:
    return ~_is_repeated_header(record) & has_a_value(_truncate_to_header_width(record))
