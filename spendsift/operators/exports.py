"""Select versions of re-exported statements. An export is keyed by source and ``exported_at``."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from spendsift.operators.skew import salted_join
from spendsift.schema import POSITION_KEYS, SOURCE_KEYS

EXPORT_KEY = (*SOURCE_KEYS, "exported_at")


def get_latest_versions(df: DataFrame) -> DataFrame:
    """Return the latest ``exported_at`` for each source."""
    return df.groupBy(*SOURCE_KEYS).agg(F.max("exported_at").alias("exported_at"))


def select_export_rows(reexports: DataFrame, exports: DataFrame) -> DataFrame:
    """Return the rows of ``exports`` (at most one per source), deduplicating redelivered rows."""
    selected = salted_join(
        reexports, exports.select(*EXPORT_KEY), EXPORT_KEY, ["source_row"], "left_semi"
    )
    return selected.dropDuplicates(list(POSITION_KEYS))


def get_latest_exports(reexports: DataFrame) -> DataFrame:
    """Return the rows of each source's latest export, regardless of arrival order."""
    return select_export_rows(reexports, get_latest_versions(reexports))


def get_incremental_exports(reexports: DataFrame, stored: DataFrame) -> DataFrame:
    """Return each source's latest export key, unless ``stored`` has that version or a later one."""
    stored_versions = get_latest_versions(stored.filter(col("exported_at").isNotNull()))
    incoming_versions = get_latest_versions(reexports).join(
        stored_versions.withColumnRenamed("exported_at", "stored_at"),
        list(SOURCE_KEYS),
        "left",
    )
    is_newer = col("stored_at").isNull() | (col("exported_at") > col("stored_at"))
    return incoming_versions.filter(is_newer).drop("stored_at")
