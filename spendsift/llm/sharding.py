"""Sharding by best-fit-decreasing bin packing, keeping each group of documents together.

Best fit is sequential, so it is applied hierarchically. Each task packs a bounded subset of the
groups into intermediate bins much smaller than a shard, which become the items of the next level.
The recursion stops when one task can pack all items, or when the bins reach the shard capacity.
"""

from __future__ import annotations

import math
from collections.abc import Callable
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    crc32,
    lit,
    octet_length,
    pmod,
    struct,
    xxhash64,
)

from spendsift.llm.best_fit import best_fit_decreasing, fill_evenly
from spendsift.llm.documents import doc_id, text_or_empty
from spendsift.llm.numbering import shuffled_position
from spendsift.llm.scratch import ScratchStore, keep
from spendsift.operators.ordering import number_rows
from spendsift.operators.skew import salted_join

ID_BYTES = 8
# Each level reduces the item count by roughly this factor.
_ITEMS_PER_BUNDLE = 32


def assign_shards(
    docs: DataFrame,
    *,
    capacity: int | None = None,
    shards: int | None = None,
    group: Column | None = None,
    items_per_task: int = 2**16,
) -> DataFrame:
    """Return ``doc_id``, ``size``, ``text_crc32``, ``shard`` and ``slot`` for every document.

    Pass ``capacity`` to use as few shards of that many bytes as best fit allows, or ``shards`` to
    get that many shards of near-equal size. A document's size is its UTF-8 byte length plus
    ``ID_BYTES``. Documents with the same ``group`` (the text by default) share a shard; a group
    larger than the capacity gets its own. Shards, and slots within a shard, are numbered
    consecutively from 0.

    A null text or group is treated as an empty string. Every input row gets a slot, including
    duplicates and null ids. Ties in group size are broken by hash, so the result does not depend
    on partitioning. With few groups, the last shards may be empty. Empty input gives empty output.
    """
    if (capacity is None) == (shards is None) or (capacity or shards or 0) < 1:
        raise ValueError(
            "Give either a positive capacity or a positive number of shards."
        )
    group = (
        text_or_empty() if group is None else coalesce(group.cast("string"), lit(""))
    )
    with ScratchStore(docs.sparkSession) as scratch:
        # Hash collisions are harmless: the colliding groups just share a shard.
        doc_sizes = scratch.store(
            docs.select(
                doc_id(),
                (octet_length(text_or_empty()).cast("long") + ID_BYTES).alias("size"),
                crc32(text_or_empty()).alias("text_crc32"),
                xxhash64(group).alias("item"),
            )
        )
        max_task_items = max(items_per_task, _ITEMS_PER_BUNDLE * (shards or 1))
        item_shards = _pack_into_shards(
            doc_sizes, capacity, shards, max_task_items, scratch
        )
        assigned = keep(
            salted_join(doc_sizes, item_shards, ["item"], ["doc_id"]).drop("item")
        )
    num_used_shards = (assigned.agg(F.max("shard")).first()[0] or 0) + 1
    slot, _ = shuffled_position(
        assigned, col("shard"), num_used_shards, ["doc_id", "text_crc32", "size"]
    )
    return assigned.withColumn("slot", slot)


def write_shards(docs: DataFrame, assignment: DataFrame, output_dir: str) -> None:
    """Write ``doc_id``, ``text`` and ``slot`` in slot order to one new subdirectory per shard."""
    size = octet_length(text_or_empty()).cast("long") + ID_BYTES
    join_key = struct(
        doc_id(), size.alias("size"), crc32(text_or_empty()).alias("text_crc32")
    )
    texts = docs.select(join_key.alias("key"), text_or_empty()).dropDuplicates(["key"])
    slots = assignment.withColumn("key", struct("doc_id", "size", "text_crc32"))
    rows = slots.join(texts, "key").select("doc_id", "text", "slot", "shard")
    sorted_rows = rows.repartitionByRange("shard", "slot").sortWithinPartitions(
        "shard", "slot"
    )
    sorted_rows.write.partitionBy("shard").parquet(output_dir)


def _pack_into_shards(
    df: DataFrame,
    capacity: int | None,
    shards: int | None,
    items_per_task: int,
    scratch: ScratchStore,
) -> DataFrame:
    """Sum ``size`` by ``item``, bin-pack the items, and return ``item`` and ``shard``."""
    items = scratch.store(df.groupBy("item").agg(F.sum("size").alias("size")))
    num_items, total_size = items.agg(count("*"), F.sum("size")).first()
    num_partitions = max(1, math.ceil(num_items / items_per_task))
    if num_partitions == 1:
        if shards:
            packer = partial(fill_evenly, bins=shards)
        else:
            packer = partial(best_fit_decreasing, capacity=capacity)
        return _pack_partitions(items, 1, packer).select(
            "item", col("bin").cast("int").alias("shard")
        )

    bin_capacity = math.ceil(
        total_size / max(num_items / _ITEMS_PER_BUNDLE, items_per_task / 3)
    )
    is_final_level = (
        capacity is not None and bin_capacity * _ITEMS_PER_BUNDLE >= capacity
    )
    packer = partial(
        best_fit_decreasing, capacity=capacity if is_final_level else bin_capacity
    )
    packed = scratch.store(_pack_partitions(items, num_partitions, packer))
    if is_final_level:
        numbered_bins = number_rows(
            packed.select("bin").distinct(), ["bin"], name="shard"
        )
        bin_shards = numbered_bins.select(
            "bin", (col("shard") - 1).cast("int").alias("shard")
        )
    else:
        bin_contents = packed.select(col("bin").alias("item"), "size")
        bin_shards = _pack_into_shards(
            bin_contents, capacity, shards, items_per_task, scratch
        ).toDF("bin", "shard")
    return salted_join(packed, bin_shards, ["bin"], ["item"]).select("item", "shard")


def _pack_partitions(
    items: DataFrame, num_partitions: int, packer: Callable[[np.ndarray], np.ndarray]
) -> DataFrame:
    """Hash-partition the items and run ``packer`` on each partition to add a ``bin`` column."""

    def pack_partition(partition: pa.Table) -> pa.Table:
        partition = partition.sort_by("item")
        bins = (
            packer(partition["size"].to_numpy()) * num_partitions
            + partition["lane"].to_numpy()
        )
        return pa.table(
            {"item": partition["item"], "size": partition["size"], "bin": bins}
        )

    partitioned = items.withColumn("lane", pmod(xxhash64("item"), num_partitions))
    return partitioned.groupBy("lane").applyInArrow(
        pack_partition, "item long, size long, bin long"
    )
