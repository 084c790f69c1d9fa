"""Test the pipeline end to end, and the queries on empty input, nulls and shuffle output loss."""

import random

import numpy as np
import pytest

import corpus_pipeline
from spendsift.llm import queries
from spendsift.llm.scratch import ScratchStore
from tests.helpers import assert_same_rows, losing_shuffle_output, collect_tuples
from tests.llm import corpus

QUERIES = [
    queries.benchmark_contamination,
    queries.host_quality,
    queries.simhash_groups,
    queries.deduplicated_lines,
    queries.packed_sequences,
    queries.lattice_likelihood,
    queries.repeated_substrings,
    queries.quality_scores,
    queries.balanced_shards,
    queries.stored_tokens,
    corpus_pipeline.run,
]


@pytest.fixture(scope="module")
def planted(tmp_path_factory):
    """Write a corpus with injected defects; return its path, clean texts and expected repairs."""
    rng = random.Random(17)
    clean = {doc_id: corpus.random_text(rng) for doc_id in range(60)}
    low_quality = {doc_id: corpus.junk(rng) for doc_id in range(100, 140)}
    benchmark_text, prefix, suffix, body = (
        corpus.random_sentence(rng, 15) for _ in range(4)
    )
    defective = {
        200: f"{body}\n{clean[0].splitlines()[0]} Go.",
        201: clean[1].replace("\n", " "),
        202: f"{prefix} {benchmark_text} {suffix}",
        203: None,
    }
    corpus_dir = corpus.write_corpus(
        tmp_path_factory.mktemp("planted"),
        documents=[
            *(clean | low_quality | defective).items(),
            (2, clean[2]),
            (None, ""),
        ],
        benchmark=[(1, benchmark_text)],
        labels=[(doc_id, int(doc_id in clean)) for doc_id in clean | low_quality],
    )
    return corpus_dir, clean, {200: body, 202: f"{prefix} . {suffix}"}


def test_each_stage_removes_its_target_defect(spark, planted):
    corpus_dir, clean, repaired = planted
    rows = collect_tuples(
        queries.read_table(spark, corpus_dir, "documents"), "doc_id", "text"
    )
    docs = corpus.documents(spark, rows)
    stage_outputs = []
    with ScratchStore(spark) as scratch:
        for _, stage in corpus_pipeline.STAGES[:-1]:
            input_df, docs = docs, scratch.store(stage(spark, docs, corpus_dir))
            corpus.assert_other_columns_preserved(docs, input_df)
            stage_outputs.append(collect_tuples(docs, "doc_id", "text"))

    def select_rows(*doc_ids):
        return [row for row in rows if row[0] in doc_ids]

    clean_with_duplicate = [*clean.items(), (2, clean[2])]
    assert_same_rows(
        stage_outputs[0], clean_with_duplicate + select_rows(200, 201, 202)
    )
    assert_same_rows(
        stage_outputs[1],
        clean_with_duplicate + select_rows(201, 202) + [(200, repaired[200])],
    )
    assert_same_rows(
        stage_outputs[2], [*clean.items(), *select_rows(202), (200, repaired[200])]
    )
    assert_same_rows(stage_outputs[3], list((clean | repaired).items()))


def test_packed_sequences_match_retained_documents(spark, planted):
    corpus_dir, clean, repaired = planted
    tokens_by_doc = {}
    for row in corpus_pipeline.run(spark, corpus_dir).orderBy("start").collect():
        tokens_by_doc.setdefault(row.doc_id, []).extend(
            np.frombuffer(row.token_ids, "<u2").tolist()
        )
    assert tokens_by_doc == {
        doc_id: corpus.reference_token_ids(text, 2)
        for doc_id, text in (clean | repaired).items()
    }


@pytest.mark.parametrize(
    "stage", [corpus_pipeline.remove_repeated_lines, corpus_pipeline.decontaminate]
)
def test_n_chars_is_updated_after_text_edits(spark, tiny_data, stage):
    docs = queries.read_table(spark, tiny_data, "documents")
    result = stage(spark, docs, tiny_data)
    assert result.dtypes == docs.dtypes
    rows = collect_tuples(result.toArrow(), "text", "n_chars")
    assert all(len(text) == n_chars for text, n_chars in rows)
    assert set(rows) - set(collect_tuples(docs, "text", "n_chars"))


@pytest.mark.parametrize("query", QUERIES)
def test_empty_input_returns_empty_result(spark, tmp_path, query):
    assert query(spark, corpus.write_corpus(tmp_path)).collect() == []


@pytest.mark.parametrize("query", QUERIES[:-1])
def test_all_null_row_returns_one_row(spark, tmp_path, query):
    null_rows = [(None, None)]
    corpus_dir = corpus.write_corpus(
        tmp_path, documents=null_rows, benchmark=null_rows, labels=null_rows
    )
    assert collect_tuples(query(spark, corpus_dir), "doc_id") == [(None,)]


@pytest.mark.usefixtures("like_a_cluster")
@pytest.mark.parametrize("query", [queries.repeated_substrings, queries.stored_tokens])
def test_block_and_file_numbering_is_stable_under_shuffle_output_loss(
    spark, tiny_data, query
):
    expected = query(spark, tiny_data).toArrow()
    with losing_shuffle_output(spark):
        actual = query(spark, tiny_data).toArrow()
    assert_same_rows(actual, expected)
