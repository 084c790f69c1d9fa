"""Test SimHash fingerprints and near-duplicate groups against an all-pairs reference."""

import random

import numpy as np
import pytest
import xxhash

from spendsift.llm import queries, simhash
from spendsift.llm.scratch import ScratchStore
from spendsift.operators.graphs import connected_components
from tests.helpers import assert_same_rows, read_table, collect_tuples
from tests.llm import corpus


def reference_fingerprint(text, shingle_size=4):
    words = corpus.split_on_whitespace(corpus.ascii_lower(text))
    starts = range(max(len(words) - shingle_size + 1, min(len(words), 1)))
    hashes = [
        xxhash.xxh64(" ".join(words[n : n + shingle_size]).encode(), 42).intdigest()
        for n in starts
    ]
    bit_counts = (sum(value >> bit & 1 for value in hashes) for bit in range(64))
    return sum((2 * count > len(hashes)) << bit for bit, count in enumerate(bit_counts))


def within(max_distance):
    return lambda left, right: ((left ^ right) % 2**64).bit_count() <= max_distance


def reference_simhash_groups(rows):
    fingerprints = [(doc_id, reference_fingerprint(text)) for doc_id, text in rows]
    roots = corpus.reference_connected_components(
        {value for _, value in fingerprints}, within(4)
    )
    doc_roots = sorted(
        (
            (doc_id, roots[value])
            for doc_id, value in fingerprints
            if doc_id is not None
        ),
        reverse=True,
    )
    min_id_by_root = {root: doc_id for doc_id, root in doc_roots}
    return [
        (doc_id, value, min_id_by_root.get(roots[value]))
        for doc_id, value in fingerprints
    ]


@pytest.fixture(scope="module")
def rows():
    rng = random.Random(6)
    words, texts = corpus.words(rng, 600), []
    for _ in range(25):
        words[rng.randrange(600)] = rng.choice(words).upper()
        texts.append(" ".join(words))
    texts += ["one", "One  two\tthree", "one two three", "a b c d e", "a b c d a b c d"]
    return [*enumerate(texts), *corpus.edge_case_rows(long_words=40_000)]


def test_groups_match_all_pairs_reference(spark, rows):
    result = collect_tuples(
        simhash.find_near_duplicate_groups(corpus.documents(spark, rows), tile_size=3)
    )
    assert_same_rows(
        [(doc_id, value % 2**64, group_id) for doc_id, value, group_id in result],
        reference_simhash_groups(rows),
    )


@pytest.mark.parametrize(
    ("distance", "tile_size"), [(4, 4096), (4, 8), (4, 1), (7, 2), (0, 2)]
)
def test_tile_pair_pruning_preserves_connected_components(spark, distance, tile_size):
    rng = random.Random(distance)
    values = {0, 15, -1, -16, -(2**63), 2**63 - 1}
    for _ in range(40):
        value = rng.getrandbits(64)
        for _ in range(10):
            value ^= sum(
                1 << bit for bit in rng.sample(range(64), distance + rng.randint(0, 1))
            )
            values.add(value - 2**63)
    fingerprints_df = spark.createDataFrame(
        [(value,) for value in values], "fingerprint long"
    )
    with ScratchStore(spark) as scratch:
        edges_df = simhash.find_spanning_edges(
            fingerprints_df, distance, tile_size, scratch
        )
        actual = dict(collect_tuples(connected_components(edges_df)))
    expected = corpus.reference_connected_components(values, within(distance))
    assert {value: actual.get(value, value) for value in values} == expected


def test_dense_cluster_yields_spanning_forest_instead_of_all_pairs():
    cluster = np.array(
        [1 << low | 1 << high for high in range(63) for low in range(high)]
    )
    src, dst = simhash.compare_tiles(cluster, cluster, 4)
    assert len(src) < 2 * len(cluster) and set(src) | set(dst) == set(cluster)


def test_deduplication_keeps_one_row_per_group(spark, rows):
    docs_df = corpus.documents(spark, rows)
    deduped_df = simhash.drop_near_duplicates(docs_df)
    roots = corpus.reference_connected_components(
        {reference_fingerprint(text) for _, text in rows}, within(4)
    )
    actual = [
        (doc_id, roots[reference_fingerprint(text)])
        for doc_id, text in collect_tuples(deduped_df, "doc_id", "text")
    ]
    expected = {
        (group_id, roots[value])
        for _, value, group_id in reference_simhash_groups(rows)
    }
    assert_same_rows(actual, list(expected))
    corpus.assert_other_columns_preserved(deduped_df, docs_df)


def test_query_matches_all_pairs_reference(spark, tiny_data):
    rows = [(row["doc_id"], row["text"]) for row in read_table(tiny_data, "documents")]
    expected = [
        (doc_id, f"{value:016x}", group_id)
        for doc_id, value, group_id in reference_simhash_groups(rows)
    ]
    assert_same_rows(queries.simhash_groups(spark, tiny_data), expected)
