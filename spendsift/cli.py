"""CLI for running jobs and queries via ``python -m spendsift`` or ``spark-submit``."""

from __future__ import annotations

import argparse
import inspect
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from spendsift.catalog import all_queries
from spendsift.operators.categorize import Rulebook
from spendsift.plans import reporting
from spendsift.plans.archive_load import ExpenseArchive
from spendsift.schema import TABLE_SCHEMAS
from spendsift.session import get_session
from spendsift.sources.folders import FolderArchive
from spendsift.sources.formats import FALLBACK_ENCODING
from spendsift.sources.starter_rules import starter_group_rules, starter_keyword_rules
from spendsift.storage import literal


def main(argv: Sequence[str] | None = None) -> None:
    """Run the selected job and print a summary of its output."""
    options = _build_parser().parse_args(argv)
    spark = SparkSession.getActiveSession() or get_session()
    options.job(spark, options).show(truncate=False)


def read_rules(spark: SparkSession, path: str, table_name: str) -> DataFrame:
    """Read a rule table from Parquet or from a ``.csv`` file with a header row."""
    if not path.lower().endswith(".csv"):
        return spark.read.parquet(literal(path))
    reader = spark.read.schema(TABLE_SCHEMAS[table_name])
    return reader.csv(
        literal(path), header=True, escape='"', enforceSchema=False, mode="FAILFAST"
    )


def _run_statements(spark: SparkSession, options: argparse.Namespace) -> DataFrame:
    archive = FolderArchive(spark, options.paths, options.fallback_encoding)
    reports = reporting.write_archive_reports(
        archive, options.output, _rulebook(spark, options)
    )
    return reporting.compute_control_totals(reports)


def _rows(spark: SparkSession, options: argparse.Namespace) -> DataFrame:
    rows_df = spark.read.parquet(options.table)
    reports = reporting.report_rows(rows_df, options.output, _rulebook(spark, options))
    return reporting.compute_control_totals(reports)


def _run_enriched(spark: SparkSession, options: argparse.Namespace) -> DataFrame:
    reports = reporting.report_enriched_files(
        spark, options.files, options.output, options.details
    )
    return reporting.compute_control_totals(reports)


def _run_load(spark: SparkSession, options: argparse.Namespace) -> DataFrame:
    expense_archive = ExpenseArchive(spark, options.output, _rulebook(spark, options))
    expense_archive.load(FolderArchive(spark, options.paths, options.fallback_encoding))
    return expense_archive.files().groupBy("status").count()


def _run_query(spark: SparkSession, options: argparse.Namespace) -> DataFrame:
    writes_files = "output_dir" in inspect.signature(options.query).parameters
    query_kwargs = {"output_dir": options.output} if writes_files else {}
    result_path = f"{options.output}/result"
    options.query(spark, options.data_dir, **query_kwargs).write.parquet(result_path)
    return spark.read.parquet(literal(result_path))


def _rulebook(spark: SparkSession, options: argparse.Namespace) -> Rulebook:
    keyword_path = options.keyword_rules
    group_path = options.group_rules
    return Rulebook(
        (
            read_rules(spark, keyword_path, "keyword_rules")
            if keyword_path
            else starter_keyword_rules(spark)
        ),
        (
            read_rules(spark, group_path, "group_rules")
            if group_path
            else starter_group_rules(spark)
        ),
    )


def _build_parser() -> argparse.ArgumentParser:
    output_args, rule_args, input_args = (
        argparse.ArgumentParser(add_help=False) for _ in range(3)
    )
    output_args.add_argument("-o", "--output", required=True, help="folder to write to")
    rule_args.add_argument(
        "--keyword-rules", help="CSV or Parquet: priority, category, keyword"
    )
    rule_args.add_argument(
        "--group-rules",
        help="CSV or Parquet: rule_position, label_pattern, category_group",
    )
    input_args.add_argument(
        "paths", nargs="+", help="statement files, and folders that hold them"
    )
    input_args.add_argument(
        "--fallback-encoding",
        default=FALLBACK_ENCODING,
        help="for files that are not UTF-8",
    )

    parser = argparse.ArgumentParser(
        prog="spendsift", description="Spending reports on Spark."
    )
    job_subparsers = parser.add_subparsers(required=True)

    def add_job(name: str, job, help_text: str, *parents: argparse.ArgumentParser):
        command = job_subparsers.add_parser(
            name, help=help_text, parents=[*parents, output_args]
        )
        command.set_defaults(job=job)
        return command

    add_job(
        "statements",
        _run_statements,
        "reports from raw bank exports",
        input_args,
        rule_args,
    )
    add_job(
        "load",
        _run_load,
        "add raw bank exports to a stored expense table",
        input_args,
        rule_args,
    )
    rows_parser = add_job(
        "rows", _rows, "reports from a table of statement rows", rule_args
    )
    rows_parser.add_argument("table", help="Parquet table of statement rows")
    enriched_parser = add_job(
        "enriched", _run_enriched, "reports from categorized CSV files"
    )
    enriched_parser.add_argument("files", nargs="+")
    enriched_parser.add_argument(
        "--details", nargs="+", default=reporting.ENRICHED_DETAIL_COLUMNS
    )

    query_parser = job_subparsers.add_parser(
        "query", help="run a ready-made query on a dataset folder"
    )
    query_subparsers = query_parser.add_subparsers(required=True, metavar="NAME")
    for name, query in all_queries().items():
        command = query_subparsers.add_parser(
            name, help=query.__doc__.splitlines()[0], parents=[output_args]
        )
        command.add_argument(
            "data_dir", help="folder with a Parquet table for each input"
        )
        command.set_defaults(job=_run_query, query=query)
    return parser
