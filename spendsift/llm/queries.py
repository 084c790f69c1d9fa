"""Queries that run the corpus operators with production settings on a directory of Parquet tables.

The directory contains ``documents`` (doc_id, text, lang, source, n_chars), ``benchmark``
(item_id, text) and ``labels`` (doc_id, quality). Large outputs are reported as checksums.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array_join, col, length, lit, lower, lpad, sha2, size

from spendsift.llm.decontamination import find_contamination
from spendsift.llm.documents import in_fold
from spendsift.llm.host_rules import apply_host_rules
from spendsift.llm.lattice import read_vocabulary
from spendsift.llm.line_dedup import dedup_lines
from spendsift.llm.lm_scoring import score_likelihood
from spendsift.llm.packing import pack_sequences
from spendsift.llm.quality_classifier import (
    QUALITY_THRESHOLD,
    QualityModel,
    fit_quality_model,
    score_quality,
)
from spendsift.llm.sharding import assign_shards
from spendsift.llm.simhash import find_near_duplicate_groups
from spendsift.llm.substring_dedup import remove_repeated_substrings
from spendsift.llm.token_files import read_token_files, write_token_files
from spendsift.llm.tokens import TokenEncoder, ids_crc32, resolve_vocabulary_path
from spendsift.workspace import create_scratch_dir

TOKENIZER_FILE = "word_bpe_49k.json"
PIECE_MODEL_FILE = "piece_bpe_32k.model"
# (number of folds, index of the held-out fold)
QUALITY_FOLD = (4, 2)
LIKELIHOOD_FOLD = (5, 1)


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's word-level 10-gram overlap with the benchmark and the items matched."""
    docs, benchmark = (
        read_table(spark, data_dir, name) for name in ("documents", "benchmark")
    )
    return find_contamination(docs, benchmark, window_words=10).select(
        "doc_id",
        "n_words",
        "n_hit",
        size("item_ids").cast("long").alias("n_items"),
        sha2(array_join("item_ids", ","), 256).alias("items_sha256"),
        (col("n_hit") > 0).alias("contaminated"),
        size("spans").cast("long").alias("n_spans"),
    )


def host_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's rule counts, its host's filter result, and whether it is kept."""
    evaluated = apply_host_rules(read_table(spark, data_dir, "documents"))
    count_cols = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]
    result_cols = ["any_failed", "host", "host_failure_rate", "host_kept"]
    return evaluated.select("doc_id", *count_cols, "base_failed", "kept", *result_cols)


def simhash_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's SimHash (4-word shingles) and its group at Hamming distance <= 4."""
    docs = read_table(spark, data_dir, "documents")
    groups = find_near_duplicate_groups(docs, shingle_words=4, max_distance=4)
    return groups.withColumn("fingerprint", lpad(lower(F.hex("fingerprint")), 16, "0"))


def deduplicated_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove lines that are near duplicates of an earlier line in the corpus from each document."""
    deduped = dedup_lines(read_table(spark, data_dir, "documents"))
    n_removed = size("removed_lines").cast("long").alias("n_removed")
    return deduped.select("doc_id", "n_lines", n_removed, "text")


def packed_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pack all documents into unpadded sequences of up to 4,096 tokens, one row per sequence."""
    return sequence_report(read_table(spark, data_dir, "documents")).drop("token_ids")


def lattice_likelihood(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's log10 probability, holding a fifth of the corpus out of training."""
    vocabulary = read_vocabulary(resolve_vocabulary_path(PIECE_MODEL_FILE))
    docs = read_table(spark, data_dir, "documents")
    return score_likelihood(docs, vocabulary, held_out=in_fold(*LIKELIHOOD_FOLD))


def repeated_substrings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report per-document removals of 50-byte substrings that occur in an earlier document."""
    deduped = remove_repeated_substrings(
        read_table(spark, data_dir, "documents"), min_bytes=50
    )
    return deduped.select(
        "doc_id",
        "n_bytes",
        (col("n_bytes") - length("kept_bytes")).alias("n_removed"),
        size("spans").cast("long").alias("n_spans"),
        sha2("kept_bytes", 256).alias("kept_sha256"),
    )


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's quality score, holding a quarter of the labels out of training."""
    scored = score_quality(
        read_table(spark, data_dir, "documents"), quality_model(spark, data_dir)
    )
    predicted = (col("score") >= QUALITY_THRESHOLD).cast("int").alias("predicted")
    return scored.select(
        "doc_id", in_fold(*QUALITY_FOLD).alias("held_out"), "score", predicted
    )


def balanced_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign documents to 24 shards of near-equal byte size; identical texts share a shard."""
    return assign_shards(read_table(spark, data_dir, "documents"), shards=24).select(
        "doc_id",
        "size",
        "text_crc32",
        lit("bytes").alias("law"),
        "shard",
        "slot",
        lit(None).cast("int").alias("grown_shard"),
    )


def stored_tokens(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write all documents to token files, then read them back and return their metadata."""
    token_dir = output_dir or create_scratch_dir(spark, "tokens")
    encoder = TokenEncoder(spark, resolve_vocabulary_path(TOKENIZER_FILE), end_id=1)
    write_token_files(read_table(spark, data_dir, "documents"), token_dir, encoder)
    return read_token_files(spark, token_dir).drop("token_ids")


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read the named Parquet table from ``data_dir``."""
    return spark.read.parquet(f"{str(data_dir).rstrip('/')}/{name}.parquet")


def quality_model(spark: SparkSession, data_dir: str) -> QualityModel:
    """Fit a quality model on the labelled documents in ``data_dir``, excluding the held-out fold."""
    labels = read_table(spark, data_dir, "labels").filter(~in_fold(*QUALITY_FOLD))
    return fit_quality_model(read_table(spark, data_dir, "documents"), labels)


def sequence_report(docs: DataFrame) -> DataFrame:
    """Pack ``docs`` into sequences of up to 4,096 tokens, with checksums and ``token_ids``."""
    encoder = TokenEncoder(
        docs.sparkSession, resolve_vocabulary_path(TOKENIZER_FILE), end_id=2
    )
    return pack_sequences(docs, encoder, max_length=4096).select(
        "doc_id",
        "start",
        "length",
        ids_crc32(col("token_ids"), encoder.dtype).alias("ids_crc32"),
        "doc_tokens",
        "sequence_id",
        lit(0).cast("long").alias("offset"),
        "bucket_position",
        "token_ids",
    )
