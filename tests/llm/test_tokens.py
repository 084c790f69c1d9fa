"""Test sequence packing and token files against the tokenizer library's full-text output."""

import random
import zlib
from collections import Counter
from itertools import accumulate

import numpy as np
import pyarrow as pa
import pytest
import zstandard
from hypothesis import given
from hypothesis import settings as generated
from hypothesis import strategies as st
from pyspark.sql.functions import coalesce, lit, xxhash64

from spendsift.llm import queries, tokens
from spendsift.llm.packing import decompose_lengths, pack_sequences
from spendsift.llm.planes import from_planes, to_planes
from spendsift.llm.token_files import read_token_files, write_token_files
from spendsift.llm.tokens import TokenEncoder, resolve_vocabulary_path
from tests.helpers import assert_same_rows, read_table, collect_tuples
from tests.llm import corpus

WORD_BOUND = queries.TOKENIZER_FILE
BYTE_LEVEL = "byte_bpe_50k.json"


@pytest.fixture(scope="module")
def rows():
    rng = random.Random(10)
    return [
        (doc_id, corpus.random_text(rng, doc_id)) for doc_id in range(12)
    ] + corpus.edge_case_rows(5000)


def make_encoder(spark, tokenizer_file=WORD_BOUND, end_id=2):
    return TokenEncoder(spark, resolve_vocabulary_path(tokenizer_file), end_id)


def crc32(token_ids):
    return zlib.crc32(np.array(token_ids, "<u4"))


def reference_token_chunks(token_ids, max_length):
    start = 0
    while start < len(token_ids):
        length = min(max_length, 2 ** ((len(token_ids) - start).bit_length() - 1))
        yield start, length, len(token_ids), token_ids[start : start + length]
        start += length


def test_lengths_decompose_into_powers_of_two():
    doc_indices, lengths = decompose_lengths(np.array([1, 8, 29]), 8)
    assert list(zip(doc_indices, lengths)) == [
        (0, 1),
        (1, 8),
        (2, 8),
        (2, 8),
        (2, 8),
        (2, 4),
        (2, 1),
    ]


@pytest.mark.parametrize("name", [WORD_BOUND, BYTE_LEVEL])
def test_each_token_is_packed_into_exactly_one_sequence(spark, rows, name):
    encoder = make_encoder(spark, name)
    assert encoder.is_word_bound == (name == WORD_BOUND)
    packed = pack_sequences(corpus.documents(spark, rows), encoder, 256).orderBy(
        "sequence_id"
    )
    packed = packed.collect()
    expected = [
        (doc_id, *chunk)
        for doc_id, text in rows
        for chunk in reference_token_chunks(
            corpus.reference_token_ids(text, 2, name), 256
        )
    ]
    actual = [
        (*row[:4], np.frombuffer(row.token_ids, encoder.dtype).tolist())
        for row in packed
    ]
    assert_same_rows(actual, expected)
    assert [row.sequence_id for row in packed] == list(range(len(packed)))
    buckets = sorted(Counter(row.length for row in packed).items(), reverse=True)
    expected_positions = [
        (length, position) for length, size in buckets for position in range(size)
    ]
    assert [(row.length, row.bucket_position) for row in packed] == expected_positions


@pytest.mark.parametrize("cache_bytes", [0, 2**20])
def test_per_word_encoding_matches_full_text_encoding(spark, monkeypatch, cache_bytes):
    monkeypatch.setattr(tokens, "_CACHE_BYTES", cache_bytes)
    rng = random.Random(19)
    fragments = [*"aZ1'`.é \t\n\x0b\x1c\x85\xa0\u0301Σİ🛒", "'s", "<|endoftext|>"]
    texts = ["".join(rng.choices(fragments, k=rng.randrange(30))) for _ in range(300)]
    batches = pa.table({"text": [text.encode() for text in texts]}).to_batches(20)
    actual = [
        token_ids for _, token_ids, _ in make_encoder(spark).encode(iter(batches))
    ]
    expected = [
        token_id for text in texts for token_id in corpus.reference_token_ids(text, 2)
    ]
    assert np.concatenate(actual).tolist() == expected


def test_sequence_ids_depend_on_seed_but_not_partitioning(spark, rows, settings):
    docs_df = corpus.documents(spark, rows[:12])
    encoder = make_encoder(spark)
    baseline = collect_tuples(pack_sequences(docs_df, encoder))
    settings({"spark.sql.shuffle.partitions": "3"})
    assert_same_rows(pack_sequences(docs_df.repartition(2), encoder), baseline)
    assert set(collect_tuples(pack_sequences(docs_df, encoder, seed=1))) != set(
        baseline
    )
    with pytest.raises(ValueError, match="power of two"):
        pack_sequences(docs_df, encoder, 1000)


@generated(deadline=None)
@given(
    st.lists(st.integers(0, 2**16 - 1), min_size=1),
    st.sampled_from("24"),
    st.booleans(),
)
def test_plane_encoding_round_trips(values, byte_width, bit_planes):
    array = np.array(values, f"<u{byte_width}")
    data = to_planes(array, bit_planes).tobytes()
    assert from_planes(data, array.dtype, len(values), bit_planes).tolist() == values


@pytest.mark.usefixtures("like_a_cluster")
@pytest.mark.parametrize(
    ("bit_planes", "end_id"), [(False, 1), (True, 1), (True, 70_000)]
)
def test_token_files_round_trip_in_doc_id_order(
    spark, rows, tmp_path, bit_planes, end_id
):
    docs_df = corpus.documents(spark, rows)
    encoder = make_encoder(spark, end_id=end_id)
    output_dir = f"{tmp_path}/tokens [1]"
    write_token_files(
        docs_df, output_dir, encoder, chunk_tokens=100, bit_planes=bit_planes
    )
    actual = read_token_files(spark, output_dir).orderBy("start").collect()

    tie_break = xxhash64(coalesce("text", lit("")))
    doc_ids, texts = zip(
        *collect_tuples(docs_df.orderBy("doc_id", tie_break), "doc_id", "text")
    )
    expected = [corpus.reference_token_ids(text, end_id) for text in texts]
    token_counts = list(map(len, expected))
    assert [row[:3] for row in actual] == list(
        zip(doc_ids, accumulate(token_counts, initial=0), token_counts)
    )
    assert [
        np.frombuffer(row.token_ids, encoder.dtype).tolist() for row in actual
    ] == expected


def test_file_matches_format_and_reader_skips_orphans_and_detects_corruption(
    spark, tmp_path
):
    docs_df = corpus.documents(spark, [(1, "a b c d")])
    token_ids = corpus.reference_token_ids("a b c d", 2)
    write_token_files(docs_df, str(tmp_path), make_encoder(spark), chunk_tokens=3)
    (path,) = (tmp_path / "planes").glob("*.bin")
    data = path.read_bytes()
    *_, offset, token_count, low_size, high_size, num_chunks = np.frombuffer(
        data[-72:], "<i8"
    )
    assert (token_count, num_chunks, offset + low_size + high_size) == (
        2,
        2,
        len(data) - 72,
    )
    assert list(zstandard.decompress(data[offset:][:low_size])) == [
        token_id % 256 for token_id in token_ids[3:]
    ]

    # Simulate an orphaned partial file from a failed task, then a flipped bit in the valid file.
    path.with_name("000000-lost.bin").write_bytes(data[:20])
    assert collect_tuples(read_token_files(spark, str(tmp_path)), "n_tokens") == [(5,)]
    path.write_bytes(data[:10] + bytes([data[10] ^ 1]) + data[11:])
    with pytest.raises(Exception, match="checksum"):
        read_token_files(spark, str(tmp_path)).collect()
    with pytest.raises(FileExistsError):
        write_token_files(docs_df, str(tmp_path), make_encoder(spark))


def test_queries_match_tokenizer_library(spark, tiny_data):
    rows = sorted(
        (row["doc_id"], row["text"]) for row in read_table(tiny_data, "documents")
    )
    tokens_by_doc = {
        doc_id: corpus.reference_token_ids(text, 1) for doc_id, text in rows
    }
    starts = accumulate(map(len, tokens_by_doc.values()), initial=0)
    expected_stored = [
        (doc_id, start, len(ids), crc32(ids))
        for (doc_id, ids), start in zip(tokens_by_doc.items(), starts)
    ]
    assert_same_rows(queries.stored_tokens(spark, tiny_data), expected_stored)
    expected_packed = [
        (doc_id, start, length, crc32(chunk), total, 0)
        for doc_id, ids in tokens_by_doc.items()
        for start, length, total, chunk in reference_token_chunks([*ids[:-1], 2], 4096)
    ]
    packed_df = queries.packed_sequences(spark, tiny_data)
    assert_same_rows(packed_df.drop("sequence_id", "bucket_position"), expected_packed)
