"""Write reports as folders of CSV files, preserving row order across part files.

Each write creates a new version of the folder. It supersedes the previous version only once it is
complete, and nothing is deleted.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field, replace
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    col,
    concat,
    floor,
    length,
    lit,
    md5,
    octet_length,
    regexp_replace,
    substring,
    when,
)

from spendsift.functions.columns import ColumnOrName, quoted
from spendsift.operators.ordering import SortedRows, number_rows
from spendsift.storage import (
    allows_any_letter,
    literal,
    new_version,
    get_latest_version_path,
)
from spendsift.workspace import run_concurrently, session_setting

PARTITION_COLUMN = "group_slug"
# A slug is not always a valid folder name, so the full value is also stored in this column.
_FULL_SLUG_COLUMN = "whole_group_slug"
_LINES_PER_FILE = 500_000

# Use standard quoting and disable trimming, since whitespace around a keyword is significant.
_CSV_OPTIONS = {
    "header": True,
    "escape": '"',
    "lineSep": "\n",
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}

# Nulls are written as empty fields and empty strings as "". The reader only distinguishes them if
# its null marker is non-empty, so use a sentinel made of Unicode noncharacters.
_NULL_MARKER = "￿\u0000null"

# File systems limit a folder name to about 255 bytes.
_MAX_FOLDER_NAME_BYTES = 200


@dataclass(frozen=True)
class Report:
    """The rows of a report and their sort order.

    ``sections`` lists the columns that split the report into separately numbered tables. If the
    first is ``group_slug``, the output is partitioned by slug. ``headers`` maps column names to
    CSV header names. ``places`` declares that the sort key is a single index from 0 up to that
    value, which allows partitioning without sampling. ``in_place`` is a predicate for rows that
    are already sorted across partitions and precede all other rows in their folder. These are
    written from their current partitions, and only the remaining rows are shuffled.
    """

    lines: DataFrame
    order_by: Sequence[ColumnOrName]
    sections: Sequence[str] = ()
    headers: Mapping[str, str] = field(default_factory=dict)
    places: int | None = None
    in_place: Column | None = None

    def ordered(self) -> DataFrame:
        """Return the rows in report order."""
        return self.lines.orderBy(*self.sections, *self.order_by)

    def numbered(self) -> DataFrame:
        """Return the rows with a ``line_no`` that starts at 1 in each section."""
        return number_rows(self.lines, self.order_by, self.sections)

    def write(self, path: str) -> None:
        """Write the report as the latest version of ``path``."""
        df = self._with_folders(self.lines, path)
        sort_keys = [*self.sections, *self.order_by]
        if self.in_place is not None:
            shuffled_df = df.filter(~self.in_place.eqNullSafe(True)).repartitionByRange(
                *sort_keys
            )
            df = df.filter(self.in_place).union(shuffled_df)
            return self._save(df.sortWithinPartitions(*sort_keys), path)
        if self.places is None:
            return self._save(df.orderBy(*sort_keys), path)
        num_partitions = self.places // _LINES_PER_FILE + 1
        partition_id = floor(col(sort_keys[0]) / _LINES_PER_FILE).cast("int")
        return self._save(
            df.repartitionById(num_partitions, partition_id).sortWithinPartitions(
                *sort_keys
            ),
            path,
        )

    def write_sorted(self, path: str) -> None:
        """Write rows that are already in report order, without a shuffle."""
        df = self._with_folders(self.lines, path)
        self._save(df.sortWithinPartitions(*self.sections, *self.order_by), path)

    def write_and_number(self, path: str) -> DataFrame:
        """Write the report and return its numbered rows, using a single sort for both."""
        sorted_rows = SortedRows(self.lines, self.order_by, self.sections)
        replace(self, lines=sorted_rows.rows).write_sorted(path)
        return sorted_rows.numbered()

    def read_back(self, path: str) -> DataFrame:
        """Read the latest version of ``path``, with columns renamed according to ``headers``."""
        spark = self.lines.sparkSession
        schema = self._with_folders(self.lines, path).schema
        reader = spark.read.schema(schema).options(**_CSV_OPTIONS)
        version_path = literal(get_latest_version_path(spark, path))
        df = reader.csv(version_path, multiLine=True, nullValue=_NULL_MARKER)
        if self._split_by:
            df = df.withColumn(PARTITION_COLUMN, col(_FULL_SLUG_COLUMN))
        return self._headed(df.select(*map(quoted, self.lines.columns)))

    @property
    def _split_by(self) -> list[str]:
        return [name for name in self.sections[:1] if name == PARTITION_COLUMN]

    def _with_folders(self, df: DataFrame, path: str) -> DataFrame:
        if not self._split_by:
            return df
        slug = col(PARTITION_COLUMN)
        allow_unicode = allows_any_letter(df.sparkSession, path)
        return df.withColumns(
            {
                _FULL_SLUG_COLUMN: slug,
                PARTITION_COLUMN: _safe_folder_name(slug, allow_unicode),
            }
        )

    def _headed(self, df: DataFrame) -> DataFrame:
        """Rename columns using ``headers``, appending ``_`` on collision with another column."""
        reserved_names = {*self.lines.columns, _FULL_SLUG_COLUMN} - set(self.headers)
        renames = {
            column: header + "_" * (header in reserved_names)
            for column, header in self.headers.items()
        }
        return df.toDF(*(renames.get(name, name) for name in df.columns))

    def _save(self, df: DataFrame, path: str) -> None:
        spark, df = df.sparkSession, self._headed(df)
        writer = df.write.partitionBy(self._split_by).options(**_CSV_OPTIONS)
        with new_version(spark, path) as version_path:
            if len({name.lower() for name in df.columns}) == len(df.columns):
                writer.csv(version_path)
            else:
                # By default the writer rejects headers that differ only in case.
                with session_setting(spark, "spark.sql.caseSensitive", "true"):
                    writer.csv(version_path)


def write_reports(reports: Mapping[str, Report], output_dir: str) -> None:
    """Write each report to ``output_dir/<name>``, leaving the rest of the folder untouched."""
    spark = next(iter(reports.values())).lines.sparkSession
    write_tasks = [
        partial(report.write, f"{output_dir}/{name}")
        for name, report in reports.items()
    ]
    run_concurrently(spark, *write_tasks)


def write_wide_table(df: DataFrame, path: str) -> None:
    """Write a table with few rows to a new version as a single file, sorted by its first column.

    The header is written as a data row because Spark's writer rejects column names that differ
    only in case.
    """
    positional_names = [f"c{i}" for i in range(len(df.columns))]
    header_df = df.sparkSession.range(1).select(
        lit(0).alias("part"), *map(lit, df.columns)
    )
    body_df = df.toDF(*positional_names).selectExpr(
        "1 AS part", *(f"string({name})" for name in positional_names)
    )
    output_df = header_df.union(body_df).toDF("part", *positional_names).repartition(1)
    writer = (
        output_df.sortWithinPartitions("part", positional_names[0]).drop("part").write
    )
    with new_version(df.sparkSession, path) as version_path:
        writer.options(**{**_CSV_OPTIONS, "header": False}).csv(version_path)


def _safe_folder_name(slug: Column, allow_unicode: bool) -> Column:
    """Return the slug if it is a valid folder name, else an ASCII prefix plus its MD5 hash."""
    ascii_prefix = regexp_replace(substring(slug, 1, 40), r"\P{ASCII}", "_")
    size_bytes = octet_length(slug)
    is_valid = (size_bytes <= _MAX_FOLDER_NAME_BYTES) & (
        lit(allow_unicode) | (size_bytes == length(slug))
    )
    return when(is_valid, slug).otherwise(concat(ascii_prefix, lit("-"), md5(slug)))
