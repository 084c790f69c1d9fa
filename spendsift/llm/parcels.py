"""Group passages into blocks and encode integer columns as compressed shuffle payloads.

One Spark row per byte position is too expensive for a whole corpus. Instead, each block (about a
megabyte of passages) sends one payload to each key range and receives one payload in reply.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import zstandard
from pyspark import TaskContext
from pyspark.sql import DataFrame

from spendsift.llm.batches import sizes_to_offsets

# A passage is a slice of a document's bytes starting at ``offset``.
PASSAGES_SCHEMA = "doc_id long, text_hash long, offset long, text binary"
PAYLOADS_SCHEMA = "block long, key_range long, parcel binary"
_PAYLOADS_ARROW_SCHEMA = pa.schema(
    {"block": pa.int64(), "key_range": pa.int64(), "parcel": pa.binary()}
)
_LONG = np.dtype("<i8")
_DELTA_ENCODING_FLAG = 0x80


def assign_blocks(passages: DataFrame, block_bytes: int) -> DataFrame:
    """Group consecutive passages by a new ``block`` id, without a shuffle.

    Materialize the result before use, as the ids depend on partitioning and row order.
    """

    def assign_block_ids(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        first_block = TaskContext.get().partitionId() << 32
        bytes_seen = 0
        for batch in batches:
            offsets = bytes_seen + sizes_to_offsets(
                pc.binary_length(batch["text"]).to_numpy()
            )
            yield batch.append_column(
                "block", pa.array(first_block + offsets[:-1] // block_bytes)
            )
            bytes_seen = offsets[-1]

    return passages.mapInArrow(assign_block_ids, f"{PASSAGES_SCHEMA}, block long")


def build_payload_table(entries: Iterable[tuple[int, int, np.ndarray]]) -> pa.Table:
    """Encode each non-empty ``(block, key_range, columns)`` entry as a ``PAYLOADS_SCHEMA`` row."""
    rows = [
        {"block": block, "key_range": key_range, "parcel": encode_payload(columns)}
        for block, key_range, columns in entries
        if columns.size
    ]
    return pa.Table.from_pylist(rows, _PAYLOADS_ARROW_SCHEMA)


def partition_by_key_range(
    block: int, columns: np.ndarray, split_points: Iterable[int]
) -> pa.Table:
    """Split a block's sorted columns at ``split_points`` into one payload per key range."""
    bounds = pairwise([0, *split_points, columns.shape[1]])
    return build_payload_table(
        (block, i, columns[:, start:end]) for i, (start, end) in enumerate(bounds)
    )


def decode_payloads(
    payloads: pa.Table, n_columns: int
) -> tuple[np.ndarray, np.ndarray]:
    """Decode all payloads; return the concatenated columns and each payload's offset in them."""
    decoded = [decode_payload(payload.as_py()) for payload in payloads["parcel"]]
    offsets = sizes_to_offsets([columns.shape[1] for columns in decoded])
    return np.hstack([np.empty((n_columns, 0), _LONG), *decoded]), offsets


def build_replies(
    payloads: pa.Table, offsets: np.ndarray, results: np.ndarray, mask: np.ndarray
) -> pa.Table:
    """Build a reply to each payload's block from its slice of ``results``, filtered by ``mask``."""
    senders = zip(payloads["block"].to_pylist(), payloads["key_range"].to_pylist())
    return build_payload_table(
        (*sender, results[:, start:end].compress(mask[start:end], axis=1))
        for sender, (start, end) in zip(senders, pairwise(offsets))
    )


def encode_payload(columns: np.ndarray) -> bytes:
    """Compress each column's significant byte planes, delta-encoding ascending columns first."""
    values = np.array(columns, _LONG, order="C")
    is_sorted = (values[:, 1:] >= values[:, :-1]).all(axis=1).tolist()
    header, body = [len(values)], []
    compressor = zstandard.ZstdCompressor(level=1).compressobj()
    for column, use_delta in zip(values, is_sorted):
        if use_delta:
            column[1:] -= column[:-1]
        width = max(1, (int(column.view(np.uint64).max()).bit_length() + 7) // 8)
        header.append(width | _DELTA_ENCODING_FLAG * use_delta)
        for byte in range(width):
            body.append(compressor.compress(column.view(np.uint8)[byte::8].copy()))
            body.append(compressor.flush(zstandard.COMPRESSOBJ_FLUSH_BLOCK))
    return b"".join([bytes(header), *body, compressor.flush()])


def decode_payload(payload: bytes) -> np.ndarray:
    """Decode the integer columns written by ``encode_payload``."""
    header = payload[1 : 1 + payload[0]]
    data = (
        zstandard.ZstdDecompressor()
        .decompressobj()
        .decompress(payload[1 + len(header) :])
    )
    widths = [entry & ~_DELTA_ENCODING_FLAG for entry in header]
    planes = iter(np.frombuffer(data, np.uint8).reshape(sum(widths), -1))
    columns = np.zeros((len(header), len(data) // sum(widths)), _LONG)
    for column, width, entry in zip(columns, widths, header):
        for byte in range(width):
            column.view(np.uint8)[byte::8] = next(planes)
        if entry & _DELTA_ENCODING_FLAG:
            column.cumsum(out=column)
    return columns


def byte_prefix_keys(data: bytes, width: int) -> np.ndarray:
    """Encode the ``width`` bytes (at most 7) at each position as an order-preserving integer."""
    count = max(0, len(data) - width + 1)
    uint64_windows = np.ndarray(count, ">u8", data + bytes(8), strides=(1,))
    return (uint64_windows >> np.uint64(64 - 8 * width)).view(np.int64)
