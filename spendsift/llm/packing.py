"""Build training sequences by power-of-two decomposition, without padding or mixing documents.

See Pouransari et al., "Dataset Decomposition: Faster LLM Training with Variable Sequence Length
Curriculum" (2024).
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import accumulate

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import bit_count, col

from spendsift.functions.columns import long_array
from spendsift.llm.batches import build_binary_array, sizes_to_offsets
from spendsift.llm.documents import select_id_and_text_bytes
from spendsift.llm.numbering import shuffled_position
from spendsift.llm.scratch import keep
from spendsift.llm.tokens import TokenEncoder

_PIECES_SCHEMA = (
    "doc_id long, start long, length long, doc_tokens long, token_ids binary"
)


def pack_sequences(
    docs: DataFrame, encoder: TokenEncoder, max_length: int = 4096, seed: int = 0
) -> DataFrame:
    """Tokenize each document and split it into sequences whose lengths are powers of two.

    A document yields as many ``max_length`` sequences as fit, then one per set bit of the remaining
    length, longest first. ``start`` is the sequence's token offset in the document, and
    ``token_ids`` holds its tokens, packed as ``encoder.dtype``. Sequences of equal length form a
    bucket, shuffled by ``seed`` and numbered by ``bucket_position``, so consecutive positions form
    a batch. ``sequence_id`` is a zero-based index across all buckets, longest first.

    Null or empty text yields one sequence containing only the end token. Every input row is packed
    independently, including duplicates and rows with a null id. Empty input produces empty output.
    """
    if max_length < 1 or max_length & (max_length - 1):
        raise ValueError(f"max_length must be a power of two, not {max_length}.")

    def split_documents(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch, token_ids, doc_offsets in encoder.encode(batches):
            doc_tokens = np.diff(doc_offsets)
            doc_indices, lengths = decompose_lengths(doc_tokens, max_length)
            offsets = sizes_to_offsets(lengths)
            yield pa.record_batch(
                {
                    "doc_id": batch["doc_id"].take(doc_indices),
                    "start": offsets[:-1] - doc_offsets[doc_indices],
                    "length": lengths,
                    "doc_tokens": doc_tokens[doc_indices],
                    "token_ids": build_binary_array(
                        token_ids, offsets * token_ids.itemsize
                    ).cast(pa.binary()),
                }
            )

    sequences = keep(
        select_id_and_text_bytes(docs).mapInArrow(split_documents, _PIECES_SCHEMA)
    )
    n_buckets = max_length.bit_length()
    bucket = n_buckets - 1 - bit_count(col("length") - 1)
    keys = ["doc_id", "start", "doc_tokens"]
    position, bucket_sizes = shuffled_position(sequences, bucket, n_buckets, keys, seed)
    numbered = sequences.withColumn("bucket_position", position)
    bucket_offset = long_array(accumulate(bucket_sizes, initial=0))[bucket]
    return numbered.withColumn("sequence_id", bucket_offset + col("bucket_position"))


def decompose_lengths(
    sizes: np.ndarray, max_length: int
) -> tuple[np.ndarray, np.ndarray]:
    """Split ``sizes`` into powers of two; return each piece's source index and length, in order."""
    powers = max_length >> np.arange(max_length.bit_length())
    counts = sizes[:, None] // powers
    counts[:, 1:] %= 2
    source_indices = np.repeat(np.arange(len(sizes)), counts.sum(axis=1))
    return source_indices, np.repeat(np.tile(powers, len(sizes)), counts.ravel())
