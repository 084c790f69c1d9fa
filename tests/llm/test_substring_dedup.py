"""Test substring deduplication against a brute-force sliding-window reference."""

import hashlib
import random
import re

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from spendsift.llm import queries
from spendsift.llm.parcels import encode_payload, decode_payload
from spendsift.llm.prefix_doubling import pair_ranks, prefix_widths
from spendsift.llm.substring_dedup import remove_repeated_substrings
from tests.helpers import assert_same_rows, read_table
from tests.llm import corpus

int64_strategy = st.integers(-(2**63), 2**63 - 1)
rank_strategy = st.sampled_from([0, 1, 7, 2**31, 2**56 - 1, 2**62])


def brute_force_substring_dedup(rows, width=50):
    encoded_docs = [(doc_id, (text or "").encode()) for doc_id, text in rows]
    min_id_by_window = {}
    for doc_id, data in sorted(row for row in encoded_docs if row[0] is not None):
        for start in range(len(data) - width + 1):
            min_id_by_window.setdefault(data[start : start + width], doc_id)
    results = []
    for doc_id, data in encoded_docs:
        removal_mask = bytearray(len(data))
        for start in range(len(data) - width + 1 if doc_id is not None else 0):
            if min_id_by_window[data[start : start + width]] < doc_id:
                removal_mask[start : start + width] = b"x" * width
        spans = [match.span() for match in re.finditer(b"x+", removal_mask)]
        results.append(
            (
                doc_id,
                len(data),
                spans,
                bytes(byte for byte, removed in zip(data, removal_mask) if not removed),
            )
        )
    return results


def run(spark, rows, **options):
    result_rows = remove_repeated_substrings(
        corpus.documents(spark, rows), **options
    ).collect()
    return [
        (*row[:2], list(map(tuple, row.spans)), bytes(row.kept_bytes))
        for row in result_rows
    ]


@pytest.mark.parametrize("block_bytes", [2**20, 500])
def test_dedup_matches_brute_force_across_block_sizes(spark, block_bytes):
    rng = random.Random(9)
    passage = corpus.random_sentence(rng, 80)
    digits = "".join(rng.choices("0123456789", k=200))
    texts = [
        digits,
        f"<{digits[:49]}>",
        f"[{digits[10:60]}]",
        digits[:50] + digits[100:150],
    ]
    texts += [
        digits[170:],
        digits[:30],
        passage + passage,
        "é" * 30 + "x",
        "y©" + "é" * 30,
    ]
    texts += [
        f"{corpus.random_text(rng)}{passage[n:]}{corpus.random_text(rng)}"
        for n in range(0, 300, 37)
    ]
    texts += ["a" * 49, "a" * 50, "a" * 200 + "\0" * 60, "\0" * 70]
    rows = [*enumerate(texts), *corpus.edge_case_rows(long_words=3000)]
    rows.append((2000, dict(rows)[1008][100:-100]))
    assert_same_rows(
        run(spark, rows, block_bytes=block_bytes), brute_force_substring_dedup(rows)
    )


@pytest.mark.parametrize("width", [1, 9, 16])
def test_custom_min_bytes_matches_brute_force_on_repetitive_text(spark, width):
    rng = random.Random(width)
    rows = [
        (n // 2, "".join(rng.choices("ab", k=rng.randint(0, 150)))) for n in range(40)
    ]
    actual = run(spark, rows, min_bytes=width, block_bytes=200)
    assert_same_rows(actual, brute_force_substring_dedup(rows, width))


def test_prefix_widths_at_most_double_up_to_window_size():
    assert prefix_widths(50) == [7, 13, 25, 50]


@settings(deadline=None)
@given(st.lists(st.tuples(rank_strategy, rank_strategy)))
def test_pair_ranks_are_dense_and_lexicographic(pairs):
    first, second = np.array(pairs, np.int64).reshape(-1, 2).T
    assert pair_ranks(first, second).tolist() == list(
        map(sorted(set(pairs)).index, pairs)
    )


@settings(deadline=None)
@given(st.lists(int64_strategy, min_size=1))
def test_payload_encoding_round_trips(values):
    columns = np.array([values, sorted(values), [0] * len(values)], np.int64)
    assert (decode_payload(encode_payload(columns)) == columns).all()


def test_query_matches_brute_force(spark, small_data):
    rows = [(row["doc_id"], row["text"]) for row in read_table(small_data, "documents")]
    expected = [
        (
            doc_id,
            size,
            size - len(kept_bytes),
            len(spans),
            hashlib.sha256(kept_bytes).hexdigest(),
        )
        for doc_id, size, spans, kept_bytes in brute_force_substring_dedup(rows)
    ]
    assert_same_rows(queries.repeated_substrings(spark, small_data), expected)
