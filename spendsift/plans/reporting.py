"""Report generation jobs for three input types: raw exports, raw rows and categorized files.

Each report is a folder of CSV files in ``output_dir``. A rerun supersedes it with a new version and
deletes nothing. ``run_status.json`` records whether the last run finished, or why it failed.
"""

from __future__ import annotations

import json
import traceback
from collections.abc import Collection, Iterator, Mapping, Sequence
from contextlib import contextmanager
from dataclasses import replace
from datetime import UTC, datetime
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array_contains, col, explode, lit, when
from pyspark.sql.types import DecimalType

from spendsift.functions.columns import union_by_name
from spendsift.functions.money import MONEY_TOTAL, total
from spendsift.operators.categorize import Rulebook
from spendsift.operators.expenses import find_numbered_expenses
from spendsift.reports import audit, monthly, summaries
from spendsift.schema import DATE_COLUMNS, MONEY_COLUMNS, POSITION_KEYS
from spendsift.sinks.csv_reports import Report, write_wide_table
from spendsift.sources.archives import Archive
from spendsift.sources.enriched import ENRICHED_HEADERS, read_enriched_records
from spendsift.sources.folders import FolderArchive, qualify_path
from spendsift.sources.records import Transform
from spendsift.sources.starter_rules import starter_rulebook
from spendsift.sources.statements import LOADED, load_statements
from spendsift.storage import exists, write_text
from spendsift.workspace import pin, run_concurrently, temporary_tables

SUMMARY_REPORT = "merchant_summary"
DETAILS_REPORT = "group_detail_tables"
MONTHLY_REPORT = "monthly_group_totals"
MATRIX_REPORT = "monthly_group_matrix"
LOAD_REPORT = "load_report"
GROUP_REPORTS = (DETAILS_REPORT, "group_category_summaries", MONTHLY_REPORT)
AUDIT_REPORTS = ("source_totals", "rule_matches", "rule_misses", "rule_summary")
REPORT_FOLDERS = (
    SUMMARY_REPORT,
    *GROUP_REPORTS,
    MATRIX_REPORT,
    *AUDIT_REPORTS,
    LOAD_REPORT,
)
STATUS_FILE = "run_status.json"

ENRICHED_SORT_COLUMNS = ("file_path", "source_row")
ENRICHED_DETAIL_COLUMNS = (
    "posted_date",
    "_description_clean",
    "_signed_amount",
    "Category",
)
# Virtual detail column that resolves to the name of each row's source file.
SOURCE_FILE_COLUMN = "__source_file"


def report_statements(
    spark: SparkSession,
    paths: Sequence[str],
    output_dir: str,
    rulebook: Rulebook | None = None,
) -> dict[str, DataFrame]:
    """Generate all reports from files and folders of raw bank exports. This is the main job.

    ``rulebook`` defaults to the starter rules. Returns each report read back from its output files.
    """
    archive = FolderArchive(spark, paths)
    return write_archive_reports(
        archive, output_dir, rulebook or starter_rulebook(spark)
    )


def write_archive_reports(
    archive: Archive, output_dir: str, rulebook: Rulebook
) -> dict[str, DataFrame]:
    """Write the same reports as ``report_statements`` from any archive of raw exports.

    Files that fail to load are listed in the load report with the reason. The job fails only if no
    file is found or none loads. Reports from previous runs are excluded from the input.
    """
    spark = archive.spark
    with _track_run_status(spark, output_dir), temporary_tables(spark) as materialize:
        input_files_df = materialize(
            _prepare_report_run(archive.requested(), output_dir)
        )
        if input_files_df.isEmpty():
            raise FileNotFoundError("The given paths hold no CSV file.")
        load_result = load_statements(archive, input_files_df, materialize)
        load_status_df = materialize(load_result.report)
        reports = {LOAD_REPORT: Report(load_status_df, ["file_path"])}
        if load_status_df.filter(col("status") == LOADED).isEmpty():
            _write(output_dir, reports)
            raise ValueError(
                f"No file could be loaded; see {output_dir}/{LOAD_REPORT}."
            )
        reports |= _build_expense_reports(
            load_result.rows, rulebook, materialize, load_result.sources
        )
        return _write(output_dir, reports)


def report_rows(
    raw_df: DataFrame, output_dir: str, rulebook: Rulebook
) -> dict[str, DataFrame]:
    """Write all reports from a DataFrame of raw statement rows and return the written reports.

    ``description`` and the position keys are required; missing date and money columns become null.
    """
    spark = raw_df.sparkSession
    with _track_run_status(spark, output_dir), temporary_tables(spark) as materialize:
        if missing_columns := [
            name
            for name in ("description", *POSITION_KEYS)
            if name not in raw_df.columns
        ]:
            raise ValueError(
                f"The statement table lacks the columns {missing_columns}."
            )
        string_columns = {
            name: (col(name) if name in raw_df.columns else lit(None)).cast("string")
            for name in (*DATE_COLUMNS, *MONEY_COLUMNS)
        }
        return _write(
            output_dir,
            _build_expense_reports(
                raw_df.withColumns(string_columns), rulebook, materialize
            ),
        )


def report_enriched_files(
    spark: SparkSession,
    files: Sequence[str],
    output_dir: str,
    detail_columns: Sequence[str] = ENRICHED_DETAIL_COLUMNS,
) -> dict[str, DataFrame]:
    """Write summary, group and monthly reports from already categorized CSV files."""
    if not files:
        raise ValueError("The list of files is empty.")
    archive = FolderArchive(spark, files, any_name=True)
    if missing_file := archive.requested().filter(~col("found")).first():
        raise FileNotFoundError(missing_file.file_path)
    return write_enriched_reports(archive, output_dir, detail_columns)


def write_enriched_reports(
    archive: Archive,
    output_dir: str,
    detail_columns: Sequence[str] = ENRICHED_DETAIL_COLUMNS,
    use_groups: bool | None = None,
) -> dict[str, DataFrame]:
    """Write the same reports as ``report_enriched_files`` from any archive, using the rows as is.

    ``detail_columns`` are exact header names, or ``SOURCE_FILE_COLUMN``. Those that exist come first
    in the detail tables, in the given order; they never affect a summary. ``use_groups`` defaults
    to whether any file has a group column; without groups, only a flat summary is written.
    """
    spark = archive.spark
    requested_headers = list(dict.fromkeys(detail_columns))
    with _track_run_status(spark, output_dir), temporary_tables(spark) as materialize:
        records_df = materialize(read_enriched_records(archive, requested_headers))
        enriched_df = records_df.filter(col("source_row").isNotNull())
        if enriched_df.isEmpty():
            raise ValueError("The given files hold no rows.")
        headers_df = records_df.select(explode("headers_found")).distinct()
        found_headers = {name for (name,) in headers_df.collect()}

        if use_groups or (use_groups is None and "CategoryGroup" in found_headers):
            return _write(
                output_dir,
                _build_enriched_reports(
                    enriched_df, requested_headers, found_headers, materialize
                ),
            )
        if any(exists(spark, f"{output_dir}/{name}") for name in GROUP_REPORTS):
            # Supersede a previous run's group reports with empty ones so no stale data remains.
            _write(
                output_dir,
                _build_enriched_reports(
                    enriched_df.filter(lit(False)),
                    requested_headers,
                    found_headers,
                    materialize,
                ),
            )
        return _write(
            output_dir,
            {SUMMARY_REPORT: summaries.merchant_summary(enriched_df, ["category"])},
        )


def compute_control_totals(written_reports: Mapping[str, DataFrame]) -> DataFrame:
    """Return ``records`` and ``total_amount`` per ``report``. The amount excludes total rows."""

    def select_control_metrics(name: str, report_df: DataFrame) -> DataFrame:
        # Resolve columns by position and type, since detail tables can have arbitrary headers.
        column_names = report_df.columns
        data_types = [field.dataType for field in report_df.schema]
        report_df = report_df.toDF(*map(str, range(len(column_names))))
        is_data_row = (
            ~report_df[column_names.index("is_total")]
            if "is_total" in column_names
            else lit(True)
        )
        amount = default_amount = lit(None)
        for index in (
            index
            for index, data_type in enumerate(data_types)
            if isinstance(data_type, DecimalType)
        ):
            amount = when(is_data_row, report_df[index])
            default_amount = lit(0)
        # Append a zero-count placeholder row so that empty reports still appear in the result.
        row_metrics_df = report_df.select(lit(name), lit(1), amount.cast(MONEY_TOTAL))
        return row_metrics_df.union(
            report_df.sparkSession.range(0, 1, 1, 1).select(
                lit(name), "id", default_amount
            )
        )

    metrics_df = union_by_name(
        select_control_metrics(*item).toDF("report", "n", "amount")
        for item in written_reports.items()
    )
    return metrics_df.groupBy("report").agg(
        F.sum("n").alias("records"),
        F.sum("amount").cast(MONEY_TOTAL).alias("total_amount"),
    )


def _build_expense_reports(
    raw_df: DataFrame,
    rulebook: Rulebook,
    materialize: Transform,
    sources_df: DataFrame | None = None,
) -> dict[str, Report]:
    """Build all reports from raw rows, reusing one categorized expense table and its aggregates.

    The table is stored sorted, so the row-level reports do not each need another shuffle.
    """
    expenses_df = find_numbered_expenses(
        raw_df, sources=sources_df, in_order=rulebook.keeps_order
    )
    categorized_df = rulebook.categorize(expenses_df)
    required_columns = {
        *summaries.DETAIL_COLUMNS,
        *audit.AUDIT_COLUMNS,
        "under_own_name",
    } - {"description"}
    # Stored rows compress better when the strings that vary most in length come last.
    stored_columns = [
        name for name in categorized_df.columns if name in required_columns
    ]
    categorized_df = categorized_df.select(
        *stored_columns, "description", "description_clean"
    )
    categorized_df = pin(
        categorized_df if rulebook.keeps_order else categorized_df.orderBy("row_index")
    )
    aggregates_df = _materialize_expense_aggregates(categorized_df, materialize)
    details_report = summaries.build_group_details(
        summaries.format_detail_lines(categorized_df),
        aggregates_df,
        order_by=["row_index"],
    )
    details_report = replace(
        details_report, in_place=summaries.presorted_details_condition(aggregates_df)
    )
    audit_reports = audit.build_audit_reports(categorized_df, rulebook, aggregates_df)
    for name in ("rule_matches", "rule_misses"):
        audit_reports[name] = replace(audit_reports[name], in_place=lit(True))
    return {
        **_build_spending_reports(categorized_df, aggregates_df, details_report),
        "source_totals": summaries.source_totals(categorized_df),
        **audit_reports,
    }


def _build_enriched_reports(
    enriched_df: DataFrame,
    requested_headers: Sequence[str],
    found_headers: Collection[str],
    materialize: Transform,
) -> dict[str, Report]:
    """Build reports from categorized rows. Requested columns use internal aliases until written."""
    derived_columns = {
        header: name
        for header, name in ENRICHED_HEADERS.items()
        if header != "posted_date"
    }
    builtin_columns = {
        name: name for name in (*derived_columns.values(), "source_file")
    } | {SOURCE_FILE_COLUMN: "source_file"}
    extra_columns, header_by_column = {}, {}
    for index, header in enumerate(requested_headers):
        if header == SOURCE_FILE_COLUMN or (
            header in builtin_columns and header not in found_headers
        ):
            header_by_column.setdefault(builtin_columns[header], header)
        elif header in found_headers and header in derived_columns:
            header_by_column[derived_columns[header]] = header
        elif header in found_headers:
            extra_columns[f"asked_{index}"], header_by_column[f"asked_{index}"] = (
                col("extra")[index],
                header,
            )

    has_original_category = array_contains("headers_found", "CategoryOriginal")
    category = when(has_original_category, col("category_original")).otherwise(
        col("category")
    )
    enriched_df = enriched_df.withColumns(extra_columns | {"category": category})
    aggregates_df = _materialize_expense_aggregates(enriched_df, materialize)
    column_by_header = {header: name for name, header in header_by_column.items()}
    label_column = column_by_header.get("description") or column_by_header.get(
        "_description_clean"
    )
    details_report = summaries.build_group_details(
        enriched_df,
        aggregates_df,
        list(header_by_column),
        ENRICHED_SORT_COLUMNS,
        label_column,
    )
    return _build_spending_reports(
        enriched_df, aggregates_df, replace(details_report, headers=header_by_column)
    )


def _materialize_expense_aggregates(
    categorized_df: DataFrame, materialize: Transform
) -> DataFrame:
    aggregates_df = materialize(summaries.aggregate_expenses(categorized_df))
    # If one task wrote it, declare a single partition so that downstream reports need no shuffle.
    return (
        aggregates_df.coalesce(1)
        if len(aggregates_df.inputFiles()) == 1
        else aggregates_df
    )


def _build_spending_reports(
    categorized_df: DataFrame, aggregates_df: DataFrame, details_report: Report
) -> dict[str, Report]:
    return {
        SUMMARY_REPORT: summaries.merchant_summary(categorized_df),
        DETAILS_REPORT: details_report,
        "group_category_summaries": summaries.category_summaries(aggregates_df),
        MONTHLY_REPORT: monthly.monthly_totals(aggregates_df),
    }


def _write(output_dir: str, reports: Mapping[str, Report]) -> dict[str, DataFrame]:
    """Write the reports concurrently and return each one read back from its output files."""

    def write_report(name: str, report: Report) -> DataFrame:
        report.write(f"{output_dir}/{name}")
        return report.read_back(f"{output_dir}/{name}")

    def write_matrix() -> None:
        if MONTHLY_REPORT in reports:
            write_wide_table(
                monthly.build_spend_matrix(reports[MONTHLY_REPORT].lines),
                f"{output_dir}/{MATRIX_REPORT}",
            )

    spark = next(iter(reports.values())).lines.sparkSession
    write_tasks = (
        partial(write_report, name, report) for name, report in reports.items()
    )
    return dict(zip(reports, run_concurrently(spark, *write_tasks, write_matrix)))


def _prepare_report_run(input_files_df: DataFrame, output_dir: str) -> DataFrame:
    output_root = qualify_path(input_files_df.sparkSession, output_dir)
    for name in REPORT_FOLDERS:
        input_files_df = input_files_df.filter(
            ~col("file_path").startswith(f"{output_root}/{name}/")
        )
    return input_files_df


@contextmanager
def _track_run_status(spark: SparkSession, output_dir: str) -> Iterator[None]:
    def write_status(status: str, **details: str) -> None:
        payload = {"status": status, "at": datetime.now(UTC).isoformat(), **details}
        write_text(spark, f"{output_dir}/{STATUS_FILE}", json.dumps(payload, indent=2))

    if not exists(spark, f"{output_dir}/{STATUS_FILE}"):
        if conflicting_folders := [
            name for name in REPORT_FOLDERS if exists(spark, f"{output_dir}/{name}")
        ]:
            raise FileExistsError(
                f"{output_dir} holds {conflicting_folders}, which no earlier run wrote."
            )
    write_status("running")
    try:
        yield
    except Exception as error:
        stack_trace = traceback.format_exc()
        write_status(
            "failed", error=type(error).__name__, message=str(error), trace=stack_trace
        )
        raise
    write_status("succeeded")
