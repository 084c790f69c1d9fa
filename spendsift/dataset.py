"""Access to the directory of Parquet tables used as input by the built-in queries."""

from __future__ import annotations

from functools import cached_property

from pyspark.sql import DataFrame, SparkSession

from spendsift.operators.categorize import Rulebook
from spendsift.operators.expenses import filter_valid_dates, find_expenses
from spendsift.schema import TABLE_SCHEMAS
from spendsift.sources.archives import TableArchive, filter_csv_files
from spendsift.storage import exists, literal


class Dataset:
    """Reader for the tables in ``TABLE_SCHEMAS``, stored as ``<data_dir>/<name>.parquet``."""

    def __init__(self, spark: SparkSession, data_dir: str):
        self.spark = spark
        self.data_dir = str(data_dir).rstrip("/")

    def path(self, name: str) -> str:
        """Return the path of the named table."""
        return f"{self.data_dir}/{name}.parquet"

    def table(self, name: str) -> DataFrame:
        """Read the named table with its declared schema."""
        return self.spark.read.schema(TABLE_SCHEMAS[name]).parquet(
            literal(self.path(name))
        )

    @property
    def rows(self) -> DataFrame:
        """The raw statement rows."""
        return self.table("statement_rows")

    @cached_property
    def rulebook(self) -> Rulebook:
        """The active categorization rules."""
        return Rulebook(self.table("keyword_rules"), self.table("group_rules"))

    @cached_property
    def draft_rulebook(self) -> Rulebook:
        """The draft keyword rules under evaluation, with the active group rules."""
        return Rulebook(self.table("draft_rules"), self.table("group_rules"))

    @property
    def expenses(self) -> DataFrame:
        """The expenses extracted from the statement rows."""
        return find_expenses(self.rows)

    @property
    def labelled(self) -> DataFrame:
        """The expenses with their category and category group."""
        return self.rulebook.categorize(self.expenses)

    @property
    def dated_labelled(self) -> DataFrame:
        """The categorized expenses that have a valid posted date."""
        return self.rulebook.categorize(filter_valid_dates(self.expenses))

    @property
    def all_statements(self) -> TableArchive:
        """All raw statement files with a ``.csv`` extension."""
        return TableArchive(filter_csv_files(self.table("statement_files")))

    @property
    def raw_and_returned_files(self) -> DataFrame:
        """The raw statement files, unioned with ``damaged_files`` if that table exists."""
        files_df = self.table("statement_files")
        has_damaged_files = exists(self.spark, self.path("damaged_files"))
        return (
            files_df.union(self.table("damaged_files"))
            if has_damaged_files
            else files_df
        )

    @property
    def requested_statements(self) -> TableArchive:
        """The raw statement files selected by the ``input_paths`` table."""
        return TableArchive(self.table("statement_files"), self.table("input_paths"))

    @property
    def enriched_files(self) -> TableArchive:
        """The files already categorized by their owners."""
        return TableArchive(self.table("enriched_files"))
