"""Test the FM-index against naive search and decontamination against an n-gram reference."""

import random
import re

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from spendsift.llm import queries
from spendsift.llm.decontamination import find_contamination, remove_contamination
from spendsift.llm.fm_index import FmIndex, WaveletTree, build_suffix_array
from tests.helpers import assert_same_rows, collect_tuples
from tests.llm import corpus

WORD = re.compile(rb"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")
token_lists = st.lists(st.integers(1, 4), max_size=150)


def reference_ngram_overlap(text, items, ngram_size=10):
    matches = list(WORD.finditer((text or "").encode().lower()))
    words = [match[0] for match in matches]
    hit_positions = set()
    item_ids = set()
    for item_id, item_text in items:
        item_words = WORD.findall((item_text or "").encode().lower())
        size = min(ngram_size, len(item_words))
        ngrams = {
            tuple(item_words[start : start + size])
            for start in range(len(item_words) - size + 1)
        }
        for start in range(len(words) - size + 1 if item_words else 0):
            if tuple(words[start : start + size]) in ngrams:
                hit_positions.update(range(start, start + size))
                item_ids.add(item_id)
    starts = [
        matches[i].start() for i in sorted(hit_positions) if i - 1 not in hit_positions
    ]
    ends = [
        matches[i].end() for i in sorted(hit_positions) if i + 1 not in hit_positions
    ]
    sorted_ids = sorted(str(item_id) for item_id in item_ids - {None})
    return len(words), len(hit_positions), sorted_ids, list(zip(starts, ends))


@pytest.fixture(scope="module")
def planted():
    rng = random.Random(1)
    words_a = corpus.words(rng, 30)
    words_b = corpus.words(rng, 14)
    items = [
        (2, " ".join(words_a)),
        (10, " ".join(words_a[15:] + words_b)),
        (10, " ".join(words_b)),
    ]
    items += [
        (3, "Short, ITEM"),
        (None, "unnamed item"),
        (4, None),
        (5, "?!"),
        (6, "istanbul"),
    ]
    texts = [
        f"{corpus.random_text(rng)} {' '.join(words_a)} {corpus.random_text(rng)}",
        "--".join(words_a[3:13]).replace("a", "A"),
        " ".join(words_a[:9]),
        " ".join(words_a[9:18]),
        " ".join(words_a + words_b) + " gap short item short item",
        "an unnamed\nitem",
        "short",
        "item",
        *(corpus.random_text(rng) for _ in range(20)),
    ]
    return [
        *enumerate(texts),
        (4, texts[4]),
        (None, texts[0]),
        *corpus.edge_case_rows(),
    ], items


@settings(deadline=None)
@given(token_lists)
def test_suffix_array_matches_naive_sort(tokens):
    tokens = [*tokens, 0]
    expected = sorted(range(len(tokens)), key=lambda start: tokens[start:])
    for alphabet_size in (5, 2**30):
        assert build_suffix_array(np.array(tokens), alphabet_size).tolist() == expected


@settings(deadline=None)
@given(token_lists, st.integers(0, 4))
def test_wavelet_tree_rank_and_access(tokens, symbol):
    tree = WaveletTree(np.array(tokens, np.int32), 5)
    positions = np.arange(len(tokens) + 1)
    ranks = tree.rank(np.full(len(positions), symbol), positions)
    assert ranks.tolist() == [tokens[:position].count(symbol) for position in positions]
    assert tree.at(positions[:-1])[0].tolist() == tokens


@settings(deadline=None)
@given(
    token_lists, st.lists(st.integers(1, 4), min_size=1, max_size=4), st.integers(1, 20)
)
def test_fm_index_locates_all_occurrences(tokens, pattern, sample_interval):
    index = FmIndex(np.array(tokens), 5, sample_interval)
    (first_row,), (count,) = index.search(
        np.array(pattern), np.array([0]), np.array([len(pattern)])
    )
    expected = [
        start
        for start in range(len(tokens))
        if tokens[start:][: len(pattern)] == pattern
    ]
    assert sorted(index.locate(np.arange(first_row, first_row + count))) == expected


@pytest.mark.parametrize("sizes", [{}, {"shard_bytes": 300, "block_bytes": 300}])
def test_hits_match_reference_across_shard_and_block_sizes(spark, planted, sizes):
    rows, items = planted
    docs = corpus.documents(spark, rows)
    benchmark = corpus.table(spark, "benchmark", items)
    actual = find_contamination(docs, benchmark, **sizes).collect()
    expected = [
        (doc_id, *reference_ngram_overlap(text, items)) for doc_id, text in rows
    ]
    assert_same_rows(
        [(*row[:4], list(map(tuple, row.spans))) for row in actual], expected
    )
    assert {row.doc_id for row in actual if row.n_hit} == {0, 1, 4, 5, None}


def test_removes_all_matching_ngrams_and_preserves_clean_rows(spark):
    rows = [(1, "Keep é, red FOX! and this"), (2, "red fox"), (3, "red red fox fox")]
    docs = corpus.documents(spark, [*rows, (4, "fox red"), (5, None), (None, "")])
    result = remove_contamination(
        docs, corpus.table(spark, "benchmark", [(1, "red fox")])
    )
    expected = [(1, "Keep é, ! and this"), (4, "fox red"), (5, None), (None, "")]
    assert_same_rows(result.select("doc_id", "text"), expected)
    corpus.assert_other_columns_preserved(result, docs)


def test_empty_benchmark_produces_no_hits(spark):
    docs = corpus.documents(spark, [(1, "a b")])
    benchmark = corpus.table(spark, "benchmark", [])
    assert collect_tuples(find_contamination(docs, benchmark)) == [(1, 2, 0, [], [])]


def test_query_matches_sql_spec(spark, small_data):
    result = queries.benchmark_contamination(spark, small_data).toArrow()
    assert_same_rows(result, corpus.run_sql_spec(small_data, "benchmark_contamination"))
    assert any(result["contaminated"].to_pylist())
