"""Lossless prefilter that keeps text with no possible cross-document match out of the suffix sort.

A window's anchor (minimizer) is the smallest hash of its shorter substrings, so equal windows have
equal anchors (Schleimer, Wilkerson and Aiken, "Winnowing", 2003). If the anchor occurs in no other
document, neither does the window. Adjacent windows usually share an anchor, so only a few bytes are
shuffled per ten bytes of text. The prefilter only selects candidates; it does not decide removals.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import length

from spendsift.llm.batches import flatten_binary_array, find_run_starts, runs
from spendsift.llm.parcels import (
    PAYLOADS_SCHEMA,
    PASSAGES_SCHEMA,
    partition_by_key_range,
    byte_prefix_keys,
    decode_payloads,
    build_replies,
)

# Fibonacci hashing multiplier: the odd integer nearest to 2**64 divided by the golden ratio.
_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)
_WINDOWS_PER_STEP = 2**15
# Extra anchor hash bits beyond those needed to index every byte in the corpus.
_SPARE_BITS = 8
_BLOCKS_PER_RANGE = 4


class _AnchorRuns(NamedTuple):
    """Runs of windows sharing an anchor. ``starts`` and ``ends`` are relative to the passage."""

    anchors: np.ndarray
    passages: np.ndarray
    starts: np.ndarray
    ends: np.ndarray


def find_candidate_repeats(
    blocks: DataFrame, window_size: int, block_bytes: int
) -> DataFrame:
    """Return passages of the materialized ``blocks`` covering all windows shared by distinct ids."""
    total_bytes = blocks.agg(F.sum(length("text"))).first()[0] or 1
    hash_bits = min(62, total_bytes.bit_length() + _SPARE_BITS)
    num_key_ranges = math.ceil(total_bytes / (_BLOCKS_PER_RANGE * block_bytes))

    def emit_anchors(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        range_bounds = np.arange(1, num_key_ranges) * (2**hash_bits // num_key_ranges)
        for batch in batches:
            for block in (batch[rows] for rows in runs(batch["block"].to_numpy())):
                anchor_runs = _find_anchor_runs(block["text"], window_size, hash_bits)
                order = np.argsort(anchor_runs.anchors)
                anchors = anchor_runs.anchors[order]
                ids = block["doc_id"].to_numpy()[anchor_runs.passages[order]]
                group_starts = find_run_starts(anchors)
                is_shared = np.minimum.reduceat(
                    ids, group_starts
                ) < np.maximum.reduceat(ids, group_starts)
                anchors = np.repeat(anchors[group_starts], 1 + is_shared)
                splits = np.searchsorted(anchors, range_bounds)
                yield from partition_by_key_range(
                    block["block"][0].as_py(), anchors[None], splits
                ).to_batches()

    def find_shared_anchors(payloads: pa.Table) -> pa.Table:
        anchors, offsets = decode_payloads(payloads, 1)
        sorted_anchors = np.sort(anchors[0])
        shared_anchors = sorted_anchors[1:][sorted_anchors[1:] == sorted_anchors[:-1]]
        return build_replies(
            payloads, offsets, anchors, _isin_sorted(anchors[0], shared_anchors)
        )

    def extract_candidates(block: pa.Table, replies: pa.Table) -> pa.Table:
        texts = block["text"].combine_chunks()
        anchor_runs = _find_anchor_runs(texts, window_size, hash_bits)
        is_shared = _isin_sorted(
            anchor_runs.anchors, np.sort(decode_payloads(replies, 1)[0][0])
        )
        _, passages, starts, ends = (column[is_shared] for column in anchor_runs)
        ends = ends + window_size - 1
        is_new_span = np.ones(len(starts), bool)
        is_new_span[1:] = (passages[1:] != passages[:-1]) | (starts[1:] > ends[:-1])
        passages, starts, ends = (
            passages[is_new_span],
            starts[is_new_span],
            ends[np.roll(is_new_span, -1)],
        )
        passage_texts = texts.to_pylist()
        candidates = [
            passage_texts[index][start:end]
            for index, start, end in zip(passages, starts, ends)
        ]
        return pa.table(
            {
                "doc_id": block["doc_id"].take(passages),
                "text_hash": block["text_hash"].take(passages),
                "offset": block["offset"].to_numpy()[passages] + starts,
                "text": pa.array(candidates, pa.binary()),
            }
        )

    anchor_payloads = blocks.mapInArrow(emit_anchors, PAYLOADS_SCHEMA)
    replies = anchor_payloads.groupBy("key_range").applyInArrow(
        find_shared_anchors, PAYLOADS_SCHEMA
    )
    return (
        blocks.groupBy("block")
        .cogroup(replies.groupBy("block"))
        .applyInArrow(extract_candidates, PASSAGES_SCHEMA)
    )


def _find_anchor_runs(texts: pa.Array, window_size: int, hash_bits: int) -> _AnchorRuns:
    """Find the anchor runs in each passage. Passages must be at least ``window_size`` bytes long."""
    data, offsets = flatten_binary_array(texts)
    chunk_starts = range(0, len(data) - window_size + 1, _WINDOWS_PER_STEP)
    chunk_size = _WINDOWS_PER_STEP + window_size - 1
    minimizers = np.concatenate(
        [
            _compute_minimizers(data[i : i + chunk_size], window_size)
            for i in chunk_starts
        ]
    )
    passage_ends = offsets[1:] - window_size + 1
    is_boundary = np.zeros(len(minimizers) + 1, bool)
    is_boundary[1:-1] = minimizers[1:] != minimizers[:-1]
    is_boundary[offsets[:-1]] = is_boundary[passage_ends] = True
    boundaries = np.flatnonzero(is_boundary)
    passages = np.searchsorted(offsets, boundaries[:-1], "right") - 1
    in_passage = boundaries[:-1] < passage_ends[passages]
    starts = boundaries[:-1][in_passage]
    ends = boundaries[1:][in_passage]
    passages = passages[in_passage]
    anchors = (minimizers[starts] * _HASH_MULTIPLIER >> np.uint64(64 - hash_bits)).view(
        np.int64
    )
    return _AnchorRuns(
        anchors, passages, starts - offsets[passages], ends - offsets[passages]
    )


def _compute_minimizers(data: bytes, window_size: int) -> np.ndarray:
    """Return each window's minimum k-gram hash, where k is two thirds of ``window_size``."""
    kgram_size = max(1, 2 * window_size // 3)
    width = min(7, kgram_size)
    hashes = byte_prefix_keys(data, width).view(np.uint64) * _HASH_MULTIPLIER
    while width < kgram_size:
        shift = min(width, kgram_size - width)
        prefix_hashes = hashes[:-shift]
        hashes = (
            (prefix_hashes ^ prefix_hashes >> np.uint64(29)) + hashes[shift:]
        ) * _HASH_MULTIPLIER
        width += shift
    while width < window_size:
        shift = min(width - kgram_size + 1, window_size - width)
        hashes = np.minimum(hashes[:-shift], hashes[shift:])
        width += shift
    return hashes


def _isin_sorted(values: np.ndarray, sorted_values: np.ndarray) -> np.ndarray:
    return (
        np.append(sorted_values, -1)[np.searchsorted(sorted_values, values)] == values
    )
