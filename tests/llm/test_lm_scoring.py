"""Test lattice likelihoods against a brute-force enumeration of segmentations."""

import math
import random
import zlib
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import col, lit

from spendsift.llm import queries
from spendsift.llm.lattice import Lattice, build_vocabulary, read_vocabulary
from spendsift.llm.lm_scoring import score_likelihood
from spendsift.llm.tokens import resolve_vocabulary_path
from tests.helpers import read_table, collect_tuples
from tests.llm import corpus

SMALL_VOCABULARY = build_vocabulary(
    {b" ": -2, b"a": -1, b"b": -3, b" a": -2, b"ab": -1.5, b"bab": -4.0}
)


def enumerate_segmentations(data):
    if not data:
        yield []
    for piece_id, piece in enumerate(SMALL_VOCABULARY.pieces):
        if data.startswith(piece):
            yield from (
                [piece_id, *rest]
                for rest in enumerate_segmentations(data[len(piece) :])
            )


def reference_log10_likelihood(word, log_probs):
    data, forward = b" " + word.encode(), [0.0]
    for end in range(1, len(data) + 1):
        starts = (
            start
            for start in range(max(0, end - 64), end)
            if data[start:end] in log_probs
        )
        forward.append(
            np.logaddexp.reduce([forward[i] + log_probs[data[i:end]] for i in starts])
        )
    return forward[-1] / math.log(10)


def reference_baseline_scores(rows, is_held_out):
    tokenized = [
        (doc_id, [*corpus.split_on_whitespace(corpus.ascii_lower(text)), None])
        for doc_id, text in rows
    ]
    counts = Counter(
        token
        for doc_id, tokens in tokenized
        if not is_held_out(doc_id)
        for token in tokens
    )
    total = counts.total()
    smoothed_total = total + 0.5 * (len(counts) + 1)
    for doc_id, tokens in tokenized:
        score = sum(
            math.log10((counts[token] + 0.5) / smoothed_total) for token in tokens
        )
        yield doc_id, is_held_out(doc_id), len(tokens), sum(
            token in counts for token in tokens
        ), total, score


def assert_scores_close(actual, expected):
    def sort_key(row):
        return str(row[:5]), round(row[5], 3)

    for actual_row, expected_row in zip(
        sorted(actual, key=sort_key), sorted(expected, key=sort_key), strict=True
    ):
        assert actual_row[:5] == expected_row[:5] and actual_row[5:] == pytest.approx(
            expected_row[5:], rel=1e-9
        )


@pytest.fixture(scope="module")
def vocabulary():
    return read_vocabulary(resolve_vocabulary_path(queries.PIECE_MODEL_FILE))


@settings(deadline=None, max_examples=40)
@given(
    st.lists(
        st.text("ab\0é", min_size=1, max_size=7).map(str.encode), min_size=1, max_size=4
    )
)
def test_forward_backward_matches_brute_force(words):
    lattice = Lattice(
        pa.array(words), SMALL_VOCABULARY.branches, SMALL_VOCABULARY.piece_at
    )
    likelihoods = []
    expected_counts = np.zeros(len(SMALL_VOCABULARY.pieces))
    for word in words:
        segmentations = enumerate_segmentations(b" " + word)
        paths = [
            (path, math.exp(SMALL_VOCABULARY.log_probs[path].sum()))
            for path in segmentations
        ]
        likelihoods.append(sum(weight for _, weight in paths))
        for path, weight in paths:
            np.add.at(expected_counts, path, 3 * weight / likelihoods[-1])
    assert lattice.log_likelihoods(SMALL_VOCABULARY.log_probs) == pytest.approx(
        np.log(likelihoods)
    )
    assert lattice.expected_uses(
        SMALL_VOCABULARY.log_probs, np.full(len(words), 3)
    ) == pytest.approx(expected_counts)


@pytest.mark.parametrize("broadcast_bytes", [0, 2000, 2**24])
def test_scores_match_reference_with_broadcast_and_join(
    spark, vocabulary, broadcast_bytes
):
    rng = random.Random(12)
    rows = [(i, corpus.random_text(rng)) for i in range(10)] + corpus.edge_case_rows(
        long_words=3000
    )
    docs = corpus.documents(spark, rows)
    held_out = col("doc_id") % 2 == 1
    result = score_likelihood(docs, vocabulary, held_out, 0, broadcast_bytes)

    baseline = list(
        reference_baseline_scores(
            rows, lambda doc_id: doc_id is not None and doc_id % 2 == 1
        )
    )
    eos_prob = (sum(not row[1] for row in baseline) + 0.5) / (baseline[0][4] + 1)
    log_probs = dict(zip(vocabulary.pieces, vocabulary.log_probs))

    def reference_score(text):
        words = corpus.split_on_whitespace(corpus.ascii_lower(text))
        length_log_prob = len(words) * math.log10(1 - eos_prob) + math.log10(eos_prob)
        return length_log_prob + sum(
            reference_log10_likelihood(word, log_probs) for word in words
        )

    assert_scores_close(
        collect_tuples(result),
        [(*row, reference_score(text)) for row, (_, text) in zip(baseline, rows)],
    )


def test_falls_back_to_vocabulary_probabilities_without_training_rows(
    spark, vocabulary
):
    result = score_likelihood(
        corpus.documents(spark, [(1, "hello")]), vocabulary, lit(True)
    )
    word_log_prob = reference_log10_likelihood(
        "hello", dict(zip(vocabulary.pieces, vocabulary.log_probs))
    )
    assert_scores_close(
        collect_tuples(result),
        [(1, True, 2, 0, 0, 0.0, word_log_prob + 2 * math.log10(0.5))],
    )


def test_query_matches_baseline_and_adaptation_improves_held_out_scores(
    spark, small_data, vocabulary
):
    rows = [(row["doc_id"], row["text"]) for row in read_table(small_data, "documents")]
    actual = collect_tuples(queries.lattice_likelihood(spark, small_data))
    baseline = reference_baseline_scores(
        rows, lambda doc_id: zlib.crc32(str(doc_id).encode()) % 5 == 1
    )
    assert_scores_close([row[:-1] for row in actual], baseline)

    unadapted_df = score_likelihood(
        corpus.documents(spark, rows), vocabulary, adaptation_steps=0
    )
    unadapted_scores = dict(collect_tuples(unadapted_df, "doc_id", "score"))
    improved = [row[-1] > unadapted_scores[row[0]] for row in actual if row[1]]
    assert all(row[-1] < 0 for row in actual) and np.mean(improved) > 0.95
