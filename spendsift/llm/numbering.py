"""Contiguous row numbering within a few buckets of any size, in seeded pseudo-random order."""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import (
    lit,
    row_number,
    shiftright,
    shiftrightunsigned,
    xxhash64,
)

from spendsift.functions.columns import long_array

_SUB_BUCKETS_PER_PARTITION = 4
_MAX_SUB_BUCKETS = 2**18


def shuffled_position(
    df: DataFrame, bucket: Column, n_buckets: int, keys: Sequence[str], seed: int = 0
) -> tuple[Column, list[int]]:
    """Return each row's position in its ``bucket`` (0 to ``n_buckets`` - 1) and the bucket sizes.

    Rows are ordered by the hash of ``keys``. The leading bits of that hash split each bucket into
    sub-buckets, so each sub-bucket is numbered by one task and only their sizes are collected. The
    result does not depend on the number of sub-buckets. ``df`` is scanned to compute the sizes, so
    it should be materialized first.
    """
    n_partitions = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    n_sub_buckets = max(
        1, min(n_partitions * _SUB_BUCKETS_PER_PARTITION, _MAX_SUB_BUCKETS // n_buckets)
    )
    sort_hash = shiftrightunsigned(xxhash64(lit(seed), *keys), 32)
    sub_bucket = (
        bucket * n_sub_buckets + shiftright(sort_hash * n_sub_buckets, 32)
    ).cast("int")

    sizes = np.zeros((n_buckets, n_sub_buckets), np.int64)
    for sub_bucket_id, size in df.groupBy(sub_bucket).count().collect():
        sizes.flat[sub_bucket_id] = size
    offsets = long_array((sizes.cumsum(axis=1) - sizes).ravel().tolist())
    local_position = (
        row_number().over(Window.partitionBy(sub_bucket).orderBy(sort_hash, *keys)) - 1
    )
    return offsets[sub_bucket] + local_position, sizes.sum(axis=1).tolist()
