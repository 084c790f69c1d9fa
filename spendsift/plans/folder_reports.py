"""Per-folder spending summaries, stored for efficient single-folder lookups.

Partitioning by folder would create millions of small files. Instead, the summaries are hashed
into a fixed number of buckets and sorted by folder within each, so a lookup prunes to a single
partition and Parquet statistics skip the other folders' data.
"""

from __future__ import annotations

import json

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, pmod
from pyspark.sql.types import StructType

from spendsift.operators.categorize import Rulebook
from spendsift.operators.expenses import find_expenses
from spendsift.operators.ordering import number_rows
from spendsift.reports.summaries import folder_summaries
from spendsift.storage import (
    literal,
    new_version,
    get_latest_version_path,
    read_text,
    write_text,
)

NUM_BUCKETS = 16
_LAYOUT_FILE = "_layout.json"


def write_folder_reports(
    rows: DataFrame, rulebook: Rulebook, output_dir: str, buckets: int = NUM_BUCKETS
) -> DataFrame:
    """Write each folder's numbered summary to a new table version and return the stored table.

    Choose ``buckets`` so that each bucket holds a few gigabytes at most.
    """
    spark = rows.sparkSession
    path = _table_path(output_dir)
    report = folder_summaries(rulebook.categorize(find_expenses(rows)), rows)
    bucketed_df = report.lines.withColumn(
        "bucket", _bucket_id(col("source_dir"), buckets)
    )
    numbered_df = number_rows(bucketed_df, report.order_by, ["bucket", "source_dir"])
    sorted_df = numbered_df.sortWithinPartitions("bucket", "source_dir", "line_no")
    layout = {"buckets": buckets, "schema": numbered_df.schema.jsonValue()}
    with new_version(spark, path) as version_dir:
        sorted_df.write.partitionBy("bucket").parquet(version_dir)
        write_text(spark, f"{version_dir}/{_LAYOUT_FILE}", json.dumps(layout))
    return read_folder_reports(spark, output_dir)


def read_folder_reports(
    spark: SparkSession, output_dir: str, source_dir: str | None = None
) -> DataFrame:
    """Read one folder's summary in line order, or all summaries if ``source_dir`` is None."""
    path = get_latest_version_path(spark, _table_path(output_dir))
    layout = json.loads(read_text(spark, f"{path}/{_LAYOUT_FILE}"))
    df = spark.read.schema(StructType.fromJson(layout["schema"])).parquet(literal(path))
    if source_dir is not None:
        bucket_filter = col("bucket") == _bucket_id(lit(source_dir), layout["buckets"])
        df = df.filter(bucket_filter & (col("source_dir") == source_dir)).orderBy(
            "line_no"
        )
    return df.drop("bucket")


def _table_path(output_dir: str) -> str:
    return f"{output_dir}/folder_summaries"


def _bucket_id(source_dir: Column, buckets: int) -> Column:
    return pmod(F.hash(source_dir), buckets)
