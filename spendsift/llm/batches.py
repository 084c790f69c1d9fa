"""Arrow and numpy helpers for the steps that run inside tasks."""

from __future__ import annotations

from collections.abc import Callable, Iterator
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql.functions import arrow_udf

WHITESPACE = b" \t\n\x0b\x0c\r"
# A task works on this much text at a time, plus at most one document.
SLICE_BYTES = 4 * 2**20


class TokenizedBatch(NamedTuple):
    """The words of some texts. Byte positions count through the texts laid end to end."""

    values: pa.Array
    starts: np.ndarray
    ends: np.ndarray
    text_starts: np.ndarray
    first_words: np.ndarray

    @property
    def counts(self) -> np.ndarray:
        """The number of words of each text."""
        return np.diff(self.first_words)

    @property
    def owners(self) -> np.ndarray:
        """The number of the text that each word is in."""
        return np.repeat(np.arange(len(self.counts)), self.counts)


def split_words(
    texts: pa.Array, separators: bytes = WHITESPACE, lower: bool = False
) -> TokenizedBatch:
    """Split binary texts at ``separators``. ``lower`` folds A to Z only. A null has no words."""
    data, text_starts = flatten_binary_array(texts)
    inside = np.frombuffer(
        data.translate(bytes(b not in separators for b in range(256))), bool
    )
    is_joined = np.zeros(len(data) + 1, bool)
    is_joined[1:-1] = inside[1:] & inside[:-1]
    is_joined[text_starts] = False
    starts = np.flatnonzero(inside & ~is_joined[:-1])
    ends = np.flatnonzero(inside & ~is_joined[1:]) + 1
    letters = data.translate(bytes(range(256)).lower() if lower else None, separators)
    values = build_binary_array(letters, sizes_to_offsets(ends - starts))
    return TokenizedBatch(
        values, starts, ends, text_starts, np.searchsorted(starts, text_starts)
    )


def flatten_binary_array(values: pa.Array) -> tuple[bytes, np.ndarray]:
    """Binary values laid end to end, with the start of each and the end of the last."""
    if not len(values):
        return b"", np.zeros(1, np.int64)
    values = values.cast(pa.large_binary()).fill_null(b"")
    _, offsets, data = values.buffers()
    offsets = np.frombuffer(offsets, np.int64, len(values) + 1, 8 * values.offset)
    return (
        data[offsets[0] : offsets[-1]].to_pybytes() if data else b""
    ), offsets - offsets[0]


def build_binary_array(data: bytes | np.ndarray, offsets: np.ndarray) -> pa.Array:
    """The inverse of ``flat_bytes``."""
    buffers = [None, pa.py_buffer(offsets.astype(np.int64)), pa.py_buffer(data)]
    return pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, buffers)


def build_list_array(
    values: pa.Array | np.ndarray, owners: np.ndarray, rows: int
) -> pa.Array:
    """Gather ``values`` into ``rows`` lists; ``owners`` names each one's row and ascends."""
    offsets = np.searchsorted(owners, np.arange(rows + 1)).astype(np.int32)
    return pa.ListArray.from_arrays(offsets, values)


def sizes_to_offsets(sizes: np.ndarray) -> np.ndarray:
    """Zero and the running totals of ``sizes``."""
    return np.concatenate([[0], np.cumsum(sizes, dtype=np.int64)])


def concat_ranges(starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """For each start, that many consecutive numbers from it, all in one array."""
    offsets = sizes_to_offsets(sizes)
    return np.arange(offsets[-1]) + np.repeat(starts - offsets[:-1], sizes)


def find_run_starts(*columns: np.ndarray) -> np.ndarray:
    """The first index of each run of equal rows."""
    is_new = np.zeros(len(columns[0]), bool)
    is_new[:1] = True
    for column in columns:
        is_new[1:] |= column[1:] != column[:-1]
    return np.flatnonzero(is_new)


def runs(*columns: np.ndarray) -> list[slice]:
    """The runs of equal rows."""
    bounds = [*find_run_starts(*columns).tolist(), len(columns[0])]
    return [slice(start, end) for start, end in pairwise(bounds)]


def slice_by_text_size(texts: pa.Array, slice_bytes: int = SLICE_BYTES) -> list[slice]:
    """Consecutive rows that hold ``slice_bytes`` of text, plus at most one document."""
    sizes = pc.binary_length(texts).fill_null(0).to_numpy()
    return runs(sizes_to_offsets(sizes)[:-1] // slice_bytes)


def split_batches(
    batches: Iterator[pa.RecordBatch], slice_bytes: int = SLICE_BYTES
) -> Iterator[pa.RecordBatch]:
    """Cut batches by the size of their ``text`` column."""
    for batch in batches:
        for rows in slice_by_text_size(batch["text"], slice_bytes):
            yield batch[rows]


def text_udf(
    function: Callable[..., pa.Array], return_type: str, slice_bytes: int = SLICE_BYTES
) -> Callable[..., Column]:
    """Make a column function of one that takes Arrow arrays: binary texts, then any others."""

    @arrow_udf(return_type)
    def by_slice(*columns: pa.Array) -> pa.Array:
        parts = slice_by_text_size(columns[0], slice_bytes)
        return pa.concat_arrays(
            [function(*(column[rows] for column in columns)) for rows in parts]
        )

    return lambda text, *others: by_slice(text.cast("binary"), *others)
