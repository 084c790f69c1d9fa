"""Exact substring deduplication: remove long substrings seen in earlier documents by suffix sorting.

See Lee et al., "Deduplicating Training Data Makes Language Models Better" (2022).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    arrays_zip,
    coalesce,
    col,
    collect_list,
    explode,
    get,
    length,
    lit,
    sequence,
    sort_array,
    struct,
    substring,
    when,
    xxhash64,
)

from spendsift.functions.columns import evaluate_once
from spendsift.llm.documents import SPANS_SCHEMA, select_id_and_text_bytes, remove_spans
from spendsift.llm.parcels import assign_blocks
from spendsift.llm.prefix_doubling import find_repeated_windows
from spendsift.llm.repeat_screen import find_candidate_repeats
from spendsift.llm.scratch import ScratchStore, keep

_PASSAGES_PER_BLOCK = 4
# The prefilter needs far less memory per byte than the sort, so its blocks are larger by this factor.
_SCREEN_BLOCKS = 4


def remove_repeated_substrings(
    docs: DataFrame, min_bytes: int = 50, block_bytes: int = 2**20
) -> DataFrame:
    """Return ``doc_id``, ``n_bytes``, the maximal removed ``spans`` and ``kept_bytes`` per text.

    A byte is removed if it lies in a substring of length ``min_bytes`` that also occurs in a
    document with a smaller id. Identical texts are sorted only once, and text that provably occurs
    in no other document is filtered out; prefix doubling then ranks all remaining suffixes exactly.
    Each task needs about 150 times ``block_bytes`` of memory. For a large corpus, use the largest
    block size that memory allows.

    A null text is treated as empty. Rows with the same id are not deduplicated against each other,
    and rows with a null id are left unchanged and do not affect other rows. Returns one row per
    input row, so empty input gives empty output.
    """
    if min_bytes < 1:
        raise ValueError("min_bytes must be positive.")
    texts = select_id_and_text_bytes(docs)
    is_eligible = col("doc_id").isNotNull() & (length("text") >= min_bytes)
    distinct_texts = (
        texts.filter(is_eligible).groupBy("text").agg(F.min("doc_id").alias("doc_id"))
    )
    key_cols = ["doc_id", "text_hash"]

    with ScratchStore(docs.sparkSession) as scratch:
        prefilter_block_bytes = _SCREEN_BLOCKS * block_bytes
        passages = _split_into_passages(
            distinct_texts, min_bytes, max(1, block_bytes // _PASSAGES_PER_BLOCK)
        )
        all_blocks = scratch.store(assign_blocks(passages, prefilter_block_bytes))
        first_occurrences = keep(
            all_blocks.filter(col("offset") == 0).select(*key_cols)
        )
        candidates = find_candidate_repeats(
            all_blocks, min_bytes, prefilter_block_bytes
        )
        candidate_blocks = scratch.store(assign_blocks(candidates, block_bytes))
        scratch.drop(all_blocks)
        runs = find_repeated_windows(
            candidate_blocks, min_bytes, block_bytes, scratch
        ).groupBy(*key_cols)
        runs = keep(
            runs.agg(sort_array(collect_list(struct("start", "end"))).alias("runs"))
        )

    empty_spans = array().cast(SPANS_SCHEMA)
    full_text_span = array(struct(lit(0), length("text"))).cast(SPANS_SCHEMA)
    spans_by_key = first_occurrences.join(runs, key_cols, "left").select(
        struct(*key_cols).alias("key"),
        coalesce(_merged(col("runs")), empty_spans).alias("spans"),
    )
    # An eligible row that is not a first occurrence is an exact duplicate, so all its text is removed.
    keyed_texts = texts.withColumn(
        "key", struct("doc_id", xxhash64("text").alias("text_hash"))
    )
    spans = coalesce("spans", when(is_eligible, full_text_span), empty_spans)
    return evaluate_once(
        keyed_texts.join(spans_by_key, "key", "left"), spans=spans
    ).select(
        "doc_id",
        length("text").cast("long").alias("n_bytes"),
        "spans",
        remove_spans(col("text"), col("spans")).alias("kept_bytes"),
    )


def _split_into_passages(
    texts: DataFrame, window_size: int, windows_per_passage: int
) -> DataFrame:
    """Split texts into overlapping passages so that each window falls in exactly one passage."""
    offsets = sequence(lit(0), length("text") - window_size, lit(windows_per_passage))
    hashed_texts = evaluate_once(texts, text_hash=xxhash64("text"))
    return hashed_texts.withColumn("offset", explode(offsets)).select(
        "doc_id",
        "text_hash",
        col("offset").cast("long"),
        substring(
            "text", col("offset") + 1, windows_per_passage + window_size - 1
        ).alias("text"),
    )


def _merged(runs: Column) -> Column:
    """Merge adjacent or overlapping runs. Both their starts and ends must be in ascending order."""

    def has_gap(left: Column, right: Column) -> Column:
        return coalesce(left["end"] < right["start"], lit(True))

    first_runs = F.filter(runs, lambda run, index: has_gap(get(runs, index - 1), run))
    last_runs = F.filter(runs, lambda run, index: has_gap(run, get(runs, index + 1)))
    return arrays_zip(first_runs["start"], last_runs["end"]).cast(SPANS_SCHEMA)
