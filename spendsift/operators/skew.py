"""Data skew handling: keep tasks balanced when one key holds a large share of the rows."""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, explode, lit, pmod, sequence, xxhash64

from spendsift.functions.columns import long_array

BUCKETS_PER_PARTITION = 16
MAX_BUCKETS = 2**16
# Skew factor: a bucket is skewed if its row count exceeds this multiple of the average.
CROWDING = 4
# Buckets with fewer rows than this are not worth salting.
MIN_ROWS_PER_SALT = 5_000


class SkewAwareRows:
    """A DataFrame wrapper that detects skewed keys.

    Keys are hashed into a fixed number of buckets and rows are counted per bucket, so the
    statistics stay small regardless of data size. Skewed buckets are then handled separately.

    Counting scans ``rows``, so it should be a stored or materialized table.
    """

    def __init__(self, rows: DataFrame, keys: Sequence[str]):
        self._rows = rows
        self._keys = list(keys)

        num_partitions = int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions"))
        num_buckets = min(num_partitions * BUCKETS_PER_PARTITION, MAX_BUCKETS)
        bucket = pmod(xxhash64(*keys), num_buckets).cast("int")
        bucket_sizes = dict(rows.groupBy(bucket).count().collect())
        rows_per_salt = max(
            MIN_ROWS_PER_SALT, CROWDING * sum(bucket_sizes.values()) / num_buckets
        )
        salt_counts = [
            math.ceil(bucket_sizes.get(i, 1) / rows_per_salt)
            for i in range(num_buckets)
        ]
        self._salts = long_array(salt_counts)[bucket] if max(salt_counts) > 1 else None

    def split(self) -> tuple[DataFrame, DataFrame | None]:
        """Return the non-skewed rows, which are safe for a window, and the skewed rows or None."""
        if self._salts is None:
            return self._rows, None
        return self._rows.filter(self._salts == 1), self._rows.filter(self._salts > 1)

    def join(
        self, lookup_df: DataFrame, salt_by: Sequence[str], how: str = "inner"
    ) -> DataFrame:
        """Perform a salted inner, left, semi or anti join with a table that has few rows per key.

        Rows in a skewed bucket are salted by hashing the ``salt_by`` columns, and the lookup rows
        in that bucket are replicated once per salt. The result is identical to that of an
        unsalted join.
        """
        if how not in ("inner", "left", "left_semi", "left_anti"):
            raise ValueError(f"A salted join cannot be of type {how!r}.")
        if self._salts is None:
            return self._rows.join(lookup_df, self._keys, how)
        # Cast the join keys: equal values only hash identically if their types match.
        key_casts = {
            key: col(key).cast(self._rows.schema[key].dataType) for key in self._keys
        }
        exploded_salts = explode(sequence(lit(0), self._salts - 1))
        replicated_df = lookup_df.withColumns(key_casts).withColumn(
            "_salt", exploded_salts
        )
        salted_df = self._rows.withColumn("_salt", pmod(F.hash(*salt_by), self._salts))
        return salted_df.join(replicated_df, [*self._keys, "_salt"], how).drop("_salt")


def salted_join(
    rows: DataFrame,
    lookup_df: DataFrame,
    keys: Sequence[str],
    salt_by: Sequence[str],
    how: str = "inner",
) -> DataFrame:
    """Join ``rows`` to ``lookup_df`` on ``keys``, salting hot keys; see ``SkewAwareRows.join``."""
    return SkewAwareRows(rows, keys).join(lookup_df, salt_by, how)


def repartition_if_underparallelized(table: DataFrame, key: str) -> DataFrame:
    """Repartition by ``key`` only if the current partitions leave at least half the cores idle."""
    num_cores = table.sparkSession.sparkContext.defaultParallelism
    return (
        table.repartition(num_cores, key)
        if table.rdd.getNumPartitions() <= num_cores / 2
        else table
    )
