"""Test the CRF against brute-force enumeration and the quality classifier on held-out rows."""

import itertools
import random
import zlib

import numpy as np
import pytest

from spendsift.llm import queries
from spendsift.llm.crf import PRIOR_LOG_ODDS, ChainCrf, fit_crf, loss_and_gradient
from spendsift.llm.quality_classifier import (
    fit_quality_model,
    filter_by_quality_score,
    score_quality,
)
from tests.helpers import assert_same_rows, read_table, collect_tuples
from tests.llm import corpus

SEQUENCE_LENGTHS = np.array([1, 0, 5, 3])


def labelled(num_docs=120):
    rng = random.Random(13)
    labels = [(doc_id, int(doc_id % 3 > 0)) for doc_id in range(num_docs)]

    def make_low_quality_text():
        prefix, suffix = (corpus.random_text(rng, rng.randint(0, 2)) for _ in range(2))
        return f"{prefix}\n{corpus.junk(rng, 6)}\n{suffix}"

    texts = [
        corpus.random_text(rng) if is_good else make_low_quality_text()
        for _, is_good in labels
    ]
    return list(enumerate(texts)), labels


@pytest.fixture(scope="module")
def model(spark):
    rows, labels = labelled()
    edge_case_labels = [
        (None, 1),
        (1001, 1),
        (1002, None),
        (1006, 0),
        (1006, 1),
        (5000, 0),
        labels[0],
    ]
    docs = corpus.documents(spark, rows + corpus.edge_case_rows())
    return fit_quality_model(
        docs, corpus.table(spark, "labels", labels + edge_case_labels)
    )


def test_marginals_match_brute_force():
    rng = np.random.default_rng(14)
    crf = ChainCrf(rng.normal(size=3), rng.normal(size=(2, 2)))
    features = rng.normal(size=(9, 3))
    expected = []
    for scores in np.split(features @ crf.weights + PRIOR_LOG_ODDS, [1, 6]):
        paths = np.array(list(itertools.product([0, 1], repeat=len(scores))))
        weights = np.exp(
            paths @ scores + crf.transitions[paths[:, :-1], paths[:, 1:]].sum(axis=1)
        )
        expected.extend(weights @ paths / weights.sum())
    assert crf.marginals(features, SEQUENCE_LENGTHS) == pytest.approx(expected)


def test_gradient_matches_finite_differences_and_fit_converges():
    rng = np.random.default_rng(15)
    data = (rng.normal(size=(9, 3)), SEQUENCE_LENGTHS, rng.integers(0, 2, 9))
    theta = rng.normal(size=7)

    def objective(params):
        return loss_and_gradient(ChainCrf(params[:3], params[3:].reshape(2, 2)), *data)

    numerical_grad = [
        (objective(theta + step)[0] - objective(theta - step)[0]) / 2e-6
        for step in 1e-6 * np.eye(7)
    ]
    assert objective(theta)[1] == pytest.approx(numerical_grad, abs=1e-5)
    fitted_params = np.concatenate(
        [param.ravel() for param in fit_crf(*data, penalty=1.0)]
    )
    assert objective(fitted_params)[1] + fitted_params == pytest.approx(
        np.zeros(7), abs=0.02
    )


def test_document_score_is_length_weighted_mean_of_line_scores(spark, model):
    rng = random.Random(16)
    # Synthetic document: prose with a block of symbol-heavy lines in the middle.
    lines = [corpus.random_sentence(rng, 20) for _ in range(9)]
    lines[3:6] = [
        " ".join(word + "$$$" for word in corpus.words(rng, 20)) for _ in range(3)
    ]
    docs = corpus.documents(spark, [(1, "\n\n".join(lines))])
    ((_, score, line_scores),) = collect_tuples(score_quality(docs, model))
    assert [line_score > 0.5 for line_score in line_scores] == [True] * 3 + [
        False
    ] * 3 + [True] * 3
    line_lengths = [len(line.replace(" ", "").encode()) for line in lines]
    assert score == pytest.approx(np.average(line_scores, weights=line_lengths))


def test_edge_case_scores_are_independent_of_partitioning(spark, model):
    rows = corpus.edge_case_rows() + [(1, "\n".join(["Go on."] * 5000))]
    docs = corpus.documents(spark, rows)
    scores = collect_tuples(score_quality(docs.coalesce(1), model), "doc_id", "score")
    assert_same_rows(
        score_quality(docs.repartition(8), model).select("doc_id", "score"), scores
    )
    assert_same_rows([row[:1] for row in scores], [row[:1] for row in rows])
    assert all(0 <= score <= 1 for _, score in scores)
    assert [dict(scores)[doc_id] for doc_id in (1001, 1002, 1003)] == [0, 0, 0]

    filtered_df = filter_by_quality_score(docs, model)
    assert_same_rows(
        filtered_df.select("doc_id"),
        [(doc_id,) for doc_id, score in scores if score >= 0.7],
    )
    corpus.assert_other_columns_preserved(filtered_df, docs)


def test_keeps_all_non_blank_documents_without_labels(spark):
    docs = corpus.documents(spark, [(1, "a\nb"), (2, "")])
    model = fit_quality_model(docs, corpus.table(spark, "labels", []))
    assert collect_tuples(filter_by_quality_score(docs, model), "doc_id") == [(1,)]


def test_held_out_labels_do_not_leak_into_scores(spark, tmp_path_factory):
    rows, labels = labelled()
    flipped_labels = [
        (doc_id, label ^ (zlib.crc32(str(doc_id).encode()) % 4 == 2))
        for doc_id, label in labels
    ]
    original_dir, flipped_dir = (
        corpus.write_corpus(
            tmp_path_factory.mktemp("corpus"), documents=rows, labels=label_rows
        )
        for label_rows in (labels, flipped_labels)
    )
    assert_same_rows(
        queries.quality_scores(spark, original_dir),
        queries.quality_scores(spark, flipped_dir),
    )


def test_query_has_high_held_out_recall_for_both_classes(spark, small_data):
    labels = {row["doc_id"]: row["quality"] for row in read_table(small_data, "labels")}
    scored_rows = queries.quality_scores(spark, small_data).collect()
    assert all(
        row.held_out == (zlib.crc32(str(row.doc_id).encode()) % 4 == 2)
        for row in scored_rows
    )
    for label in (0, 1):
        held_out_rows = [
            row
            for row in scored_rows
            if row.held_out and labels.get(row.doc_id) == label
        ]
        assert np.mean([row.predicted == label for row in held_out_rows]) >= 0.95
