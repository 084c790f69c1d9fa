"""Test line deduplication against exact all-pairs Jaccard similarity."""

import random
from functools import cache

import pytest
from pyspark.sql.functions import (
    array,
    arrays_overlap,
    asc_nulls_last,
    col,
    lit,
    struct,
    xxhash64,
)

from spendsift.llm import line_dedup
from spendsift.llm.line_dedup import dedup_lines, drop_repeated_lines
from spendsift.llm.line_sketches import (
    LineSimilarity,
    build_shingle_bitmaps,
    passes_bitmap_filter,
    signatures,
    passes_signature_filter,
)
from spendsift.llm.scratch import ScratchStore
from spendsift.llm.union_find import find_roots
from tests.helpers import assert_same_rows, collect_tuples
from tests.llm import corpus


@cache
def shingles(line, width=8):
    return {
        line[start : start + width] for start in range(max(1, len(line) - width + 1))
    }


def jaccard_similarity(left, right):
    return len(shingles(left) & shingles(right)) / len(shingles(left) | shingles(right))


def brute_force_line_dedup(rows):
    """Deduplicate lines by comparing all pairs. ``rows`` must already be sorted."""
    lines_by_doc = {row: [] if row[1] is None else row[1].split("\n") for row in rows}
    non_blank_lines = {
        line
        for lines in lines_by_doc.values()
        for line in lines
        if corpus.split_on_whitespace(line)
    }
    roots = corpus.reference_connected_components(
        non_blank_lines, lambda a, b: jaccard_similarity(a, b) >= 0.8
    )
    seen_roots, results = set(), {}
    for (doc_id, text), lines in lines_by_doc.items():
        removed_indices = []
        for i, line in enumerate(lines):
            if line in roots:
                removed_indices += [i] * (roots[line] in seen_roots)
                seen_roots.add(roots[line])
        deduped_text = "\n".join(
            line for i, line in enumerate(lines) if i not in removed_indices
        )
        results[doc_id, text] = (
            doc_id,
            text and deduped_text,
            len(lines),
            removed_indices,
        )
    return [results[row] for row in rows]


def add_typos(rng, line, num_edits):
    chars = list(line)
    for position in rng.sample(range(len(chars)), num_edits):
        chars[position] = rng.choice("XYZÖ🛒")
    return "".join(chars)


@pytest.fixture(scope="module")
def docs(spark):
    rng = random.Random(7)
    lines = ["Of.", "Of.", "of.", "", " ", "", "ab" * 40, "ba" * 9]
    for _ in range(12):
        lines.append(corpus.random_sentence(rng, 25))
        for _ in range(6):
            lines.append(add_typos(rng, lines[-1], rng.choice([0, 1, 1, 5])))
    rng.shuffle(lines)
    texts = ["\n".join(lines[start : start + 4]) for start in range(0, len(lines), 4)]
    return corpus.documents(
        spark, [*enumerate(texts), *corpus.edge_case_rows(long_words=3000)]
    )


def collect_sorted_docs(docs):
    return collect_tuples(
        docs.orderBy(asc_nulls_last("doc_id"), xxhash64("text")), "doc_id", "text"
    )


def test_dedup_matches_brute_force(docs):
    assert_same_rows(
        dedup_lines(docs), brute_force_line_dedup(collect_sorted_docs(docs))
    )


def test_finds_all_duplicates_within_bucket_and_preserves_other_columns(
    docs, monkeypatch
):
    def single_bucket_signatures(lines, similarity):
        return signatures(lines, similarity).withColumn("buckets", array(lit(0)))

    monkeypatch.setattr(line_dedup, "signatures", single_bucket_signatures)
    monkeypatch.setattr(line_dedup, "DENSE_BUCKET", 0)
    result = drop_repeated_lines(docs)
    expected = [row[:2] for row in brute_force_line_dedup(collect_sorted_docs(docs))]
    assert_same_rows(result.select("doc_id", "text"), expected)
    corpus.assert_other_columns_preserved(result, docs)


def test_similarity_threshold_is_inclusive(spark):
    base = "abcdefghijklmno"
    rows = [(1, base), (2, base + "pq"), (3, "RST" + base)]
    assert (
        jaccard_similarity(base, rows[1][1]),
        jaccard_similarity(base, rows[2][1]),
    ) == (0.8, 8 / 11)
    result = dedup_lines(corpus.documents(spark, rows)).orderBy("doc_id")
    assert collect_tuples(result, "text") == [(base,), ("",), ("RST" + base,)]


@pytest.mark.parametrize("shared", [8, 40, 400])
def test_lsh_bands_and_sketch_filters_have_high_recall_at_threshold(spark, shared):
    rng = random.Random(shared)
    full_lines = [
        "".join(rng.choices("abcdefghij ", k=shared * 5 // 4 + 7)) for _ in range(1000)
    ]
    lines = [
        line
        for full_line in full_lines
        for line in (full_line, full_line[: shared + 7])
    ]
    lines_df = spark.createDataFrame(enumerate(lines), "line_id long, line string")
    similarity = LineSimilarity()
    sketches = signatures(lines_df, similarity).join(
        build_shingle_bitmaps(lines_df, similarity), "line_id"
    )
    next_sketches = sketches.select(
        (col("line_id") - 1).alias("line_id"), struct("*").alias("other")
    )
    candidate_pairs = (
        sketches.filter("line_id % 2 = 0")
        .join(next_sketches, "line_id")
        .filter(
            arrays_overlap("buckets", "other.buckets")
            & passes_signature_filter(
                col("signature"), col("other.signature"), similarity
            )
            & passes_bitmap_filter(col("bitmap"), col("other.bitmap"), similarity)
        )
    )
    assert candidate_pairs.count() >= 0.98 * len(full_lines)


def test_shared_passage_does_not_cause_all_pairs_verification(spark, monkeypatch):
    rng = random.Random(18)
    original_verify = line_dedup.verified
    pair_counts = []

    def verify_spy(pairs, *args):
        pair_counts.append(pairs.count())
        return original_verify(pairs, *args)

    monkeypatch.setattr(line_dedup, "verified", verify_spy)
    passage = corpus.random_sentence(rng, 60)
    rows = [
        (i, f"{corpus.random_sentence(rng, rng.randint(1, 40))} {passage}")
        for i in range(300)
    ]
    assert_same_rows(
        dedup_lines(corpus.documents(spark, rows)), brute_force_line_dedup(rows)
    )
    assert sum(pair_counts) < 10 * len(rows)


def test_union_find_handles_long_chains_and_large_star_graphs(spark):
    chain = random.Random(8).sample(range(1, 301), 300)
    edges = [
        *zip(chain, chain[1:]),
        *((9000, leaf) for leaf in range(1000, 8000)),
        (-1, -1),
    ]
    with ScratchStore(spark) as scratch:
        roots = collect_tuples(
            find_roots(spark.createDataFrame(edges, "a long, b long"), scratch)
        )
    expected = [(node, 1) for node in range(2, 301)]
    assert_same_rows(
        roots, expected + [(node, 1000) for node in [*range(1001, 8000), 9000]]
    )
