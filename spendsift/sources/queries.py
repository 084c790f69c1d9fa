"""Queries over the raw files in a dataset directory."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from spendsift.dataset import Dataset
from spendsift.functions.money import cast_decimals_to_double
from spendsift.sources import archives, enriched, headerless, recovery, statements
from spendsift.sources.layouts import KEY_ROLES


def discover_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resolve the input file and directory paths to a deduplicated list of CSV files."""
    dataset = Dataset(spark, data_dir)
    return archives.discover_files(
        dataset.table("input_paths"), dataset.table("statement_files")
    )


def profile_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each file's encoding, line ending, delimiter, quote character and header flag."""
    profiles = statements.profile_files(
        Dataset(spark, data_dir).table("statement_files")
    )
    return profiles.select(
        "file_path", "encoding", "line_ending", "delimiter", "quote_char", "has_header"
    )


def resolve_roles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each file's normalized header and its description, debit, credit and amount columns."""
    profiles = statements.profile_files(
        Dataset(spark, data_dir).table("statement_files")
    )
    return statements.resolve_roles(profiles).select(
        "file_path",
        "header_names",
        "column_count",
        *(f"{role}_column" for role in KEY_ROLES),
    )


def scan_statements(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read statement files of any dialect and layout into one table of string cells."""
    rows = statements.scan_statements(Dataset(spark, data_dir).all_statements)
    return rows.select(*statements.STATEMENT_COLUMNS)


def scan_headerless(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the cells of headerless files, with positional column names."""
    records = headerless.headerless_records(Dataset(spark, data_dir).all_statements)
    return headerless.explode_cells_by_position(records)


def guess_headerless_roles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Infer the date, money and description columns of each headerless file."""
    records = headerless.headerless_records(Dataset(spark, data_dir).all_statements)
    role_columns = (
        headerless.column_name(col(role)).alias(f"{role}_column")
        for role in ("date", "money", "description")
    )
    return headerless.infer_column_indexes(records).select(
        "file_path", "records", *role_columns
    )


def load_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each requested file's load status, with its row count or skip reason."""
    return statements.load_report(Dataset(spark, data_dir).requested_statements).drop(
        "error"
    )


def record_repair_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the title lines, blank records, repeated headers and ragged records per file."""
    return statements.audit_repairs(Dataset(spark, data_dir).all_statements)


def recover_damaged_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recover transactions from files the standard reader misparses, and list the repairs."""
    return recovery.recover_transactions(
        Dataset(spark, data_dir).raw_and_returned_files
    )


def scan_enriched(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read already-categorized files into one typed table."""
    rows = enriched.scan_enriched(Dataset(spark, data_dir).enriched_files)
    return cast_decimals_to_double(rows.drop("extra", "headers_found"))
