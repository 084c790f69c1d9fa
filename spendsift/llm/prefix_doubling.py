"""Distributed prefix doubling (Manber and Myers, "Suffix Arrays", 1993), up to a given depth.

A suffix's initial rank is the integer value of its first few bytes. Each pass pairs the rank at
every position with the rank at a growing offset, sorts the pairs across the cluster and re-ranks
them, doubling the sorted prefix length. A suffix is dropped as soon as its prefix is unique.

The sort is a sample sort. Each block sorts and deduplicates its pairs locally, so even the most
frequent string costs one entry per block. Spark shuffles the entries by key range, one task ranks
each range, and the ranks are shuffled back. Positions are never shuffled: a block identifies its
strings by their local rank, which it can always recompute from its text.
"""

from __future__ import annotations

import math
from bisect import bisect_left
from functools import partial
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    explode,
    length,
    lit,
    pmod,
    sequence,
    substring,
    xxhash64,
)

from spendsift.llm.batches import flatten_binary_array, concat_ranges, find_run_starts
from spendsift.llm.parcels import (
    PAYLOADS_SCHEMA,
    partition_by_key_range,
    byte_prefix_keys,
    decode_payloads,
    build_replies,
)
from spendsift.llm.scratch import ScratchStore
from spendsift.operators.ordering import number_rows

_INITIAL_PREFIX_BYTES = 7
_BLOCKS_PER_RANGE = 2
_MAX_KEY_RANGES = 2**19
_SAMPLES_PER_RANGE = 32
_UNIQUE_RANK = -1
_NO_DOCUMENT = np.iinfo(np.int64).max


def find_repeated_windows(
    blocks: DataFrame, window: int, block_bytes: int, scratch: ScratchStore
) -> DataFrame:
    """Find runs of byte windows that also occur in a document with a smaller id.

    Returns ``doc_id``, ``text_hash``, ``start`` and ``end`` for each run. ``blocks`` must be a
    materialized table of passages that are each at least ``window`` bytes long.
    """
    widths = prefix_widths(window)
    splitters = blocks.sparkSession.sparkContext.broadcast(
        _sample_range_boundaries(blocks, window, block_bytes)
    )
    by_block = blocks.groupBy("block")
    replies = None
    for depth in range(2, len(widths) + 1):
        is_last = depth == len(widths)
        emit_pairs = partial(_emit_rank_pairs, widths[:depth], splitters, is_last)
        if replies is None:
            pairs = by_block.applyInArrow(
                lambda block: emit_pairs(block, None), PAYLOADS_SCHEMA
            )
        else:
            with_ranks = by_block.cogroup(replies.groupBy("block"))
            pairs = with_ranks.applyInArrow(
                lambda block, ranks: emit_pairs(block, ranks), PAYLOADS_SCHEMA
            )
        reduce_range = _resolve_min_doc_ids if is_last else _rerank
        previous_replies = replies
        replies = scratch.store(
            pairs.groupBy("key_range").applyInArrow(reduce_range, PAYLOADS_SCHEMA)
        )
        if previous_replies is not None:
            scratch.drop(previous_replies)
    return by_block.cogroup(replies.groupBy("block")).applyInArrow(
        lambda block, block_replies: _find_duplicate_runs(widths, block, block_replies),
        "doc_id long, text_hash long, start long, end long",
    )


def prefix_widths(window: int) -> list[int]:
    """Return prefix lengths that at most double, from one that fits in a long up to ``window``."""
    widths = [math.ceil(window / 2), window]
    while widths[0] > _INITIAL_PREFIX_BYTES:
        widths.insert(0, math.ceil(widths[0] / 2))
    return widths


def dense_ranks(keys: np.ndarray) -> np.ndarray:
    """Return the zero-based dense rank of each key. Keys must be non-negative."""
    index_bits = len(keys).bit_length()
    if int(keys.max(initial=0)).bit_length() + index_bits < 64:
        # Pack the index into the low bits: sorting values is several times faster than argsort.
        order = keys << index_bits
        order |= np.arange(len(keys), dtype=np.uint32)
        order.sort()
        is_new_key = (order[1:] ^ order[:-1]) >= 2**index_bits
        order &= 2**index_bits - 1
    else:
        order = np.argsort(keys)
        is_new_key = np.diff(keys[order]) != 0
    ranks = np.zeros(len(keys), np.uint32)
    ranks[order[1:]] = np.cumsum(is_new_key, dtype=np.uint32)
    return ranks.astype(np.int64)


def pair_ranks(first: np.ndarray, second: np.ndarray) -> np.ndarray:
    """Return the dense rank of each ``(first, second)`` pair in lexicographic order."""
    base = int(second.max(initial=0)) + 1
    if (int(first.max(initial=0)) + 1) * base >= 2**63:
        first = dense_ranks(first - first.min())
        if len(first) * base >= 2**63:
            second, base = dense_ranks(second), len(second)
    return dense_ranks(first * base + second)


class _Block:
    """A block's passages, concatenated in a deterministic order."""

    def __init__(self, passages: pa.Table):
        sort_keys = [(name, "ascending") for name in ("doc_id", "text_hash", "offset")]
        self.passages = passages.sort_by(sort_keys)
        self.data, self.offsets = flatten_binary_array(
            self.passages["text"].combine_chunks()
        )

    def starts(self, width: int) -> tuple[np.ndarray, np.ndarray]:
        """Return the start and passage index of each ``width``-byte window within a passage."""
        counts = np.diff(self.offsets) - width + 1
        return concat_ranges(self.offsets[:-1], counts), np.repeat(
            np.arange(len(counts)), counts
        )

    def local_names(self, widths: list[int]) -> tuple[np.ndarray, np.ndarray]:
        """Return the block-local rank of each position's prefix for the last two ``widths``."""
        local_ranks = dense_ranks(self._short_keys(widths[0]))
        for prev_width, width in pairwise(widths):
            prev_ranks = local_ranks
            shift = width - prev_width
            local_ranks = pair_ranks(
                prev_ranks[: len(prev_ranks) - shift], prev_ranks[shift:]
            )
        return prev_ranks, local_ranks

    def first_documents(
        self, local_ranks: np.ndarray, passages: np.ndarray
    ) -> np.ndarray:
        """Return, per local rank, the minimum ``doc_id`` of the ``passages`` in which it occurs."""
        min_doc_ids = np.full(len(self.data), _NO_DOCUMENT)
        np.minimum.at(
            min_doc_ids, local_ranks, self.passages["doc_id"].to_numpy()[passages]
        )
        return min_doc_ids

    def _short_keys(self, width: int) -> np.ndarray:
        """Return keys that sort like ``byte_prefix_keys`` but are smaller, as few bigrams occur."""
        count = len(self.data) - width + 1
        bigrams = byte_prefix_keys(self.data, 2)
        bigram_ranks = np.cumsum(np.bincount(bigrams) > 0) - 1
        digits = bigram_ranks[bigrams]
        keys = np.zeros(count, np.int64)
        for start in range(0, width - 1, 2):
            keys *= bigram_ranks[-1] + 1
            keys += digits[start : start + count]
        return keys << 8 | np.frombuffer(self.data, np.uint8)[width - 1 :]


def _emit_rank_pairs(
    widths: list[int],
    splitters: Broadcast,
    is_last: bool,
    passages: pa.Table,
    replies: pa.Table | None,
) -> pa.Table:
    """Emit a block's distinct rank pairs for the last of ``widths``, partitioned by key range.

    Each entry holds a local rank, two global ranks and a metadata value: its minimum ``doc_id`` in
    the block on the last pass, or whether it repeats in the block on earlier passes.
    """
    block, (prev_width, width) = _Block(passages), widths[-2:]
    prev_local_ranks, local_ranks = block.local_names(widths)
    if replies is None:
        ranks = byte_prefix_keys(block.data, prev_width)
    else:
        tied_local_ranks, tied_global_ranks = decode_payloads(replies, 2)[0]
        ranks = np.full(len(prev_local_ranks), _UNIQUE_RANK)
        ranks[tied_local_ranks] = tied_global_ranks
        ranks = ranks[prev_local_ranks]
    shifted_ranks = ranks[width - prev_width :]

    starts, passage_indices = block.starts(width)
    is_tied = (ranks[starts] != _UNIQUE_RANK) & (shifted_ranks[starts] != _UNIQUE_RANK)
    starts = starts[is_tied]
    passage_indices = passage_indices[is_tied]
    local_ranks = local_ranks[starts]
    counts = np.bincount(local_ranks)
    distinct_ranks = np.flatnonzero(counts)
    representatives = np.empty(len(counts), np.int64)
    representatives[local_ranks] = starts
    representatives = representatives[distinct_ranks]
    metadata = (
        block.first_documents(local_ranks, passage_indices) if is_last else counts > 1
    )

    entries = np.stack(
        [
            distinct_ranks,
            ranks[representatives],
            shifted_ranks[representatives],
            metadata[distinct_ranks],
        ]
    )
    split_points = (
        bisect_left(
            representatives,
            splitter[:width],
            key=lambda start: block.data[start : start + width],
        )
        for splitter in splitters.value
    )
    return partition_by_key_range(passages["block"][0].as_py(), entries, split_points)


def _rerank(parcels: pa.Table) -> pa.Table:
    """Rank the pairs in one key range and reply with the new ranks of those still tied."""
    (local_ranks, first, second, repeats_in_block), offsets = decode_payloads(
        parcels, 4
    )
    ranks = pair_ranks(first, second)
    is_tied = np.bincount(ranks)[ranks] + repeats_in_block > 1
    ranks += parcels["key_range"][0].as_py() << 32
    return build_replies(parcels, offsets, np.stack([local_ranks, ranks]), is_tied)


def _resolve_min_doc_ids(parcels: pa.Table) -> pa.Table:
    """Reply with the entries in one key range that have a smaller ``doc_id`` in another block."""
    (local_ranks, first, second, local_min_ids), offsets = decode_payloads(parcels, 4)
    ranks = pair_ranks(first, second)
    global_min_ids = np.full(len(ranks), _NO_DOCUMENT)
    np.minimum.at(global_min_ids, ranks, local_min_ids)
    return build_replies(
        parcels, offsets, local_ranks[None], global_min_ids[ranks] < local_min_ids
    )


def _find_duplicate_runs(
    widths: list[int], passages: pa.Table, replies: pa.Table
) -> pa.Table:
    """Find runs of a block's windows that also occur with a smaller ``doc_id`` in any block."""
    block = _Block(passages)
    starts, passage_indices = block.starts(widths[-1])
    local_ranks = block.local_names(widths)[1][starts]
    seen_elsewhere = np.zeros(len(block.data), bool)
    seen_elsewhere[decode_payloads(replies, 1)[0][0]] = True
    doc_ids = block.passages["doc_id"].to_numpy()[passage_indices]
    is_duplicate = seen_elsewhere[local_ranks] | (
        block.first_documents(local_ranks, passage_indices)[local_ranks] < doc_ids
    )

    starts = starts[is_duplicate]
    passage_indices = passage_indices[is_duplicate]
    run_indices = find_run_starts(starts - np.arange(len(starts)), passage_indices)
    offset_deltas = block.passages["offset"].to_numpy() - block.offsets[:-1]
    run_start = starts[run_indices] + offset_deltas[passage_indices[run_indices]]
    run_end = run_start + np.diff(run_indices, append=len(starts)) + widths[-1] - 1
    documents = block.passages.select(["doc_id", "text_hash"]).take(
        passage_indices[run_indices]
    )
    return documents.append_column("start", [run_start]).append_column("end", [run_end])


def _sample_range_boundaries(
    blocks: DataFrame, window: int, block_bytes: int
) -> list[bytes]:
    """Sample sorted splitters (fewer than ``_MAX_KEY_RANGES``) that partition suffixes evenly."""
    total_bytes = blocks.agg(F.sum(length("text"))).first()[0] or 0
    n_ranges = min(
        math.ceil(total_bytes / (_BLOCKS_PER_RANGE * block_bytes)), _MAX_KEY_RANGES
    )
    if n_ranges < 2:
        return []
    stride = math.ceil(total_bytes / (n_ranges * _SAMPLES_PER_RANGE))
    first_start = pmod(xxhash64("doc_id", "offset"), stride)
    last_start = length("text") - window
    samples = (
        blocks.filter(first_start <= last_start)
        .select(
            "text",
            explode(sequence(first_start, last_start, lit(stride))).alias("start"),
        )
        .select(substring("text", col("start") + 1, window).alias("window"))
        .distinct()
    )
    numbered = number_rows(samples, ["window"], name="number")
    spacing = max(1, math.ceil(numbered.count() / n_ranges))
    return sorted(
        bytes(row[1]) for row in numbered.filter(col("number") % spacing == 0).collect()
    )
