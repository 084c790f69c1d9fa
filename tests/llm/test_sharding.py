"""Test best-fit bin packing against a linear-scan reference, and shard assignment invariants."""

import random
import zlib
from collections import Counter, defaultdict

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import col

from spendsift.llm import queries
from spendsift.llm.best_fit import best_fit_decreasing, fill_evenly
from spendsift.llm.sharding import assign_shards, write_shards
from tests.helpers import assert_same_rows, read_table, collect_tuples
from tests.llm import corpus


def reference_best_fit(sizes, capacity):
    free_space, item_to_bin = [], {}
    for item in sorted(range(len(sizes)), key=lambda item: -sizes[item]):
        candidates = [
            (free, bin_id)
            for bin_id, free in enumerate(free_space)
            if free >= sizes[item]
        ]
        _, item_to_bin[item] = min(candidates, default=(capacity, len(free_space)))
        free_space += [capacity] * (not candidates)
        free_space[item_to_bin[item]] -= sizes[item]
    return [item_to_bin[item] for item in range(len(sizes))]


def validate_and_get_shard_bytes(assignment, rows):
    """Validate row sizes, group co-location and slots, then return sorted shard sizes in bytes."""
    actual = collect_tuples(assignment, "doc_id", "size", "text_crc32", "shard", "slot")
    encoded = [(doc_id, (text or "").encode()) for doc_id, text in rows]
    expected = [(doc_id, len(data) + 8, zlib.crc32(data)) for doc_id, data in encoded]
    assert_same_rows([row[:3] for row in actual], expected)
    assert len({row[1:3] for row in actual}) == len({row[1:4] for row in actual})
    shard_bytes = Counter()
    slots_by_shard = defaultdict(list)
    for _, size, _, shard, slot in actual:
        shard_bytes[shard] += size
        slots_by_shard[shard].append(slot)
    assert all(
        sorted(slots) == list(range(len(slots))) for slots in slots_by_shard.values()
    )
    assert sorted(shard_bytes) == list(range(len(shard_bytes)))
    return sorted(shard_bytes.values())


@pytest.fixture(scope="module")
def rows():
    rng = random.Random(11)
    texts = [corpus.random_sentence(rng, rng.randint(1, 40)) for _ in range(6000)]
    return list(enumerate(texts + texts[:500]))


@settings(deadline=None)
@given(st.lists(st.integers(1, 120), max_size=200), st.integers(1, 100))
def test_best_fit_matches_reference(sizes, capacity):
    actual = best_fit_decreasing(np.array(sizes, np.int64), capacity)
    assert actual.tolist() == reference_best_fit(sizes, capacity)


def test_best_fit_tree_stays_balanced_on_sorted_inserts():
    sizes = np.arange(10_001, 15_001)
    assert (
        best_fit_decreasing(np.concatenate([sizes, 20_000 - sizes]), 20_000).max()
        == 4999
    )


def test_oversized_item_does_not_unbalance_other_bins():
    sizes = np.array([1000, *[5] * 30])
    assert sorted(np.bincount(fill_evenly(sizes, 4), sizes)) == [50, 50, 50, 1000]


@pytest.mark.parametrize("items_per_task", [2**16, 2000])
def test_fixed_shard_count_is_balanced_and_deterministic(spark, rows, items_per_task):
    docs = corpus.documents(spark, rows)
    assignment = assign_shards(docs, shards=6, items_per_task=items_per_task)
    shard_bytes = validate_and_get_shard_bytes(assignment, rows)
    assert len(shard_bytes) == 6 and shard_bytes[-1] < 1.05 * shard_bytes[0]
    repartitioned_assignment = assign_shards(
        docs.repartition(5), shards=6, items_per_task=items_per_task
    )
    assert_same_rows(repartitioned_assignment, assignment)


@pytest.mark.parametrize("items_per_task", [2**16, 2000])
@pytest.mark.parametrize("capacity", [2000, 90_000])
def test_fixed_capacity_uses_near_optimal_shard_count(
    spark, rows, capacity, items_per_task
):
    docs = corpus.documents(spark, rows)
    assignment = assign_shards(docs, capacity=capacity, items_per_task=items_per_task)
    shard_bytes = validate_and_get_shard_bytes(assignment, rows)
    assert (
        shard_bytes[-1] <= capacity
        and len(shard_bytes) <= 1.02 * sum(shard_bytes) / capacity + 1
    )


def test_edge_case_rows_are_assigned_and_written_exactly_once(spark, tmp_path):
    rows = corpus.edge_case_rows() + [(doc_id, "a hot text") for doc_id in range(7000)]
    docs = corpus.documents(spark, rows)
    assignment = assign_shards(docs, shards=24)
    validate_and_get_shard_bytes(assignment, rows)
    write_shards(docs, assignment, f"{tmp_path}/shards")
    written_df = spark.read.parquet(f"{tmp_path}/shards")
    assignment_cols = ["doc_id", "shard", "slot"]
    assert_same_rows(
        written_df.select(*assignment_cols), assignment.select(*assignment_cols)
    )
    assert_same_rows(
        written_df.select("doc_id", "text"),
        [(doc_id, text or "") for doc_id, text in rows],
    )


def test_supports_custom_grouping_column(spark):
    docs = corpus.documents(
        spark, [(i, str(i), [None, "a", "b"][i % 3]) for i in range(10, 40)]
    )
    assignment = assign_shards(docs, shards=3, group=col("source"))
    assert (
        len(
            {
                (doc_id % 3, shard)
                for doc_id, shard in collect_tuples(assignment, "doc_id", "shard")
            }
        )
        == 3
    )
    with pytest.raises(ValueError, match="either"):
        assign_shards(docs, shards=3, capacity=5)


def test_query_produces_balanced_shards(spark, small_data):
    rows = [(row["doc_id"], row["text"]) for row in read_table(small_data, "documents")]
    shard_bytes = validate_and_get_shard_bytes(
        queries.balanced_shards(spark, small_data), rows
    )
    assert len(shard_bytes) == 24 and shard_bytes[-1] < 1.01 * shard_bytes[0]
