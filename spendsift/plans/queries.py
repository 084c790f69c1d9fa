"""End-to-end jobs that run on a dataset directory and return results read from their output.

Jobs write to ``output_dir``, or to a scratch directory if none is given.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from spendsift.dataset import Dataset
from spendsift.functions.money import cast_decimals_to_double
from spendsift.operators.ordering import number_presorted_rows, number_rows
from spendsift.plans import reporting
from spendsift.plans.archive_load import ExpenseArchive
from spendsift.plans.folder_reports import NUM_BUCKETS, write_folder_reports
from spendsift.plans.reexports import MonthlyTotals, StatementTable
from spendsift.plans.relabelling import ExpenseHistory
from spendsift.reports.summaries import (
    DETAIL_COLUMNS,
    SUMMARY_COLUMNS,
    summary_sort_order,
)
from spendsift.schema import MONEY_COLUMNS, POSITION_KEYS
from spendsift.storage import literal
from spendsift.workspace import create_scratch_dir

# Maps the columns requested by ``enriched_detail_tables`` to their output names.
_ENRICHED_DETAILS = {
    "posted_date": "posted_date",
    "description": "description",
    "memo": "memo",
    "_signed_amount": "signed_amount",
    "Category": "category",
    reporting.SOURCE_FILE_COLUMN: "source_file",
}


def statements_to_reports(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write all reports from the requested raw exports and return the master summary."""
    dataset = Dataset(spark, data_dir)
    target_dir = output_dir or create_scratch_dir(spark, "reports")
    reports = reporting.write_archive_reports(
        dataset.requested_statements, target_dir, dataset.rulebook
    )
    return cast_decimals_to_double(
        reports[reporting.SUMMARY_REPORT].select(*SUMMARY_COLUMNS)
    )


def statement_detail_tables(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write all reports from the requested raw exports and return each group's detail lines."""
    dataset = Dataset(spark, data_dir)
    target_dir = output_dir or create_scratch_dir(spark, "reports")
    reports = reporting.write_archive_reports(
        dataset.requested_statements, target_dir, dataset.rulebook
    )
    return _number_detail_lines(reports[reporting.DETAILS_REPORT], DETAIL_COLUMNS)


def rows_to_reports(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write all reports from the statement rows and return control totals for the output files."""
    dataset = Dataset(spark, data_dir)
    target_dir = output_dir or create_scratch_dir(spark, "reports")
    rows = spark.read.parquet(literal(dataset.path("statement_rows")))
    reports = reporting.report_rows(rows, target_dir, dataset.rulebook)
    return cast_decimals_to_double(reporting.compute_control_totals(reports))


def enriched_files_to_reports(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write reports from already-categorized files and return the master summary."""
    archive = Dataset(spark, data_dir).enriched_files
    target_dir = output_dir or create_scratch_dir(spark, "reports")
    reports = reporting.write_enriched_reports(archive, target_dir, use_groups=True)
    return cast_decimals_to_double(
        reports[reporting.SUMMARY_REPORT].select(*SUMMARY_COLUMNS)
    )


def enriched_detail_tables(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write reports from categorized files with custom detail columns; return each group's lines."""
    archive = Dataset(spark, data_dir).enriched_files
    target_dir = output_dir or create_scratch_dir(spark, "reports")
    reports = reporting.write_enriched_reports(
        archive, target_dir, list(_ENRICHED_DETAILS), use_groups=True
    )
    details_df = reports[reporting.DETAILS_REPORT].withColumnsRenamed(_ENRICHED_DETAILS)
    output_cols = list(_ENRICHED_DETAILS.values())
    missing_cols = {
        name: lit(None).cast("string")
        for name in output_cols
        if name not in details_df.columns
    }
    return _number_detail_lines(details_df.withColumns(missing_cols), output_cols)


def enriched_flat_report(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write and return a flat summary of already-categorized files, without category groups."""
    archive = Dataset(spark, data_dir).enriched_files
    target_dir = output_dir or create_scratch_dir(spark, "reports")
    summary_df = reporting.write_enriched_reports(
        archive, target_dir, use_groups=False
    )[reporting.SUMMARY_REPORT]
    numbered_df = number_rows(summary_df, summary_sort_order(["category"]))
    return cast_decimals_to_double(numbered_df.select("line_no", *SUMMARY_COLUMNS[1:]))


def per_folder_reports(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    buckets: int = NUM_BUCKETS,
) -> DataFrame:
    """Write and return a spending summary for each statement folder in a single run."""
    dataset = Dataset(spark, data_dir)
    target_dir = output_dir or create_scratch_dir(spark, "reports")
    summaries_df = write_folder_reports(
        dataset.rows, dataset.rulebook, target_dir, buckets
    )
    return cast_decimals_to_double(
        summaries_df.select("source_dir", "line_no", *SUMMARY_COLUMNS)
    )


def resume_statement_load(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Simulate an interrupted archive load, resume it, and return per-file statuses and totals.

    The first run commits one batch, then writes the second and stops before committing it.
    """
    dataset = Dataset(spark, data_dir)
    target_dir = output_dir or create_scratch_dir(spark, "archive")
    archive = dataset.requested_statements
    first_run = ExpenseArchive(spark, target_dir, dataset.rulebook)
    for batch_index, batch in enumerate(
        first_run.pending_batches(archive, min_batches=2)
    ):
        txn = first_run.write_batch(batch)
        if batch_index > 0:
            break
        txn.commit()

    second_run = ExpenseArchive(spark, target_dir, dataset.rulebook)
    second_run.load(archive)
    return cast_decimals_to_double(second_run.files().drop("error"))


def upsert_reexports(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Store the statement rows, upsert the corrected exports, and return the table."""
    dataset = Dataset(spark, data_dir)
    table = StatementTable(spark, output_dir or create_scratch_dir(spark, "statements"))
    table.create(dataset.rows)
    table.merge(dataset.table("reexport_rows"))
    return table.rows().select(
        *POSITION_KEYS,
        "exported_at",
        "posted_date",
        "description",
        "category",
        *MONEY_COLUMNS,
    )


def refresh_monthly_totals(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Store the monthly totals, refresh them with the corrected exports, and return the diff."""
    dataset = Dataset(spark, data_dir)
    totals = MonthlyTotals(
        spark, output_dir or create_scratch_dir(spark, "monthly"), dataset.rulebook
    )
    totals.create(dataset.rows)
    return cast_decimals_to_double(totals.refresh(dataset.table("reexport_rows")))


def recategorize_stored_expenses(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Store the labelled expenses, relabel them with the draft rules, and summarize the changes."""
    dataset = Dataset(spark, data_dir)
    history = ExpenseHistory(spark, output_dir or create_scratch_dir(spark, "history"))
    history.create(dataset.rows, dataset.rulebook)
    return cast_decimals_to_double(history.relabel(dataset.draft_rulebook))


def _number_detail_lines(
    details_df: DataFrame, output_cols: Sequence[str]
) -> DataFrame:
    group_keys = ["category_group", "group_slug"]
    numbered_df = number_presorted_rows(details_df, group_keys)
    return cast_decimals_to_double(
        numbered_df.select(*group_keys, "line_no", "is_total", *output_cols)
    )
