"""Near-duplicate detection with SimHash, using exact comparison between tiles of fingerprints.

The Hamming distance between two fingerprints is at least the difference of their popcounts, and the
same holds for each segment of the 64 bits. A tile contains fingerprints with the same per-segment
popcounts, so tile pairs whose popcounts differ by more than the maximum distance are pruned. Larger
corpora use more segments, which keeps tiles full while pruning a growing fraction of the pairs.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from itertools import islice, pairwise, repeat

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_count,
    ceil,
    coalesce,
    col,
    collect_list,
    count,
    explode,
    lit,
    pmod,
    shiftleft,
    shiftrightunsigned,
    xxhash64,
)

from spendsift.functions.columns import long_array
from spendsift.llm.batches import text_udf
from spendsift.llm.documents import document_key, restored, alias_passthrough_columns
from spendsift.llm.scratch import ScratchStore, keep
from spendsift.operators.graphs import connected_components, union_sets
from spendsift.operators.skew import salted_join

HASH_SEED = 42
_SHINGLES_PER_BATCH = 2**15
_COMPARISONS_PER_BATCH = 2**16
# A cell id has one base-128 digit per segment, holding that segment's popcount.
_DIGIT_BITS = 7
_MAX_SEGMENTS = 8
_MAX_NEIGHBOUR_CELLS = 4096


def find_near_duplicate_groups(
    docs: DataFrame,
    shingle_words: int = 4,
    max_distance: int = 4,
    tile_size: int = 4096,
) -> DataFrame:
    """Return ``doc_id``, ``fingerprint`` (a long) and ``component_id`` for every document.

    Fingerprints within Hamming distance ``max_distance`` are connected, and ``component_id`` is the
    smallest id in the connected component. A text with fewer than ``shingle_words`` words forms a
    single shingle. A null or blank text has fingerprint zero and is matched like any other.

    Returns one row per input row, so empty input gives empty output. A row with a null id can
    connect other rows but never supplies the ``component_id``.
    """
    return _assign_components(docs, shingle_words, max_distance, tile_size).select(
        "document.doc_id", "fingerprint", col("first.doc_id").alias("component_id")
    )


def drop_near_duplicates(
    docs: DataFrame,
    shingle_words: int = 4,
    max_distance: int = 4,
    tile_size: int = 4096,
) -> DataFrame:
    """Keep exactly one row, with the smallest id, per group from ``find_near_duplicate_groups``."""
    canonical_keys = (
        _assign_components(docs, shingle_words, max_distance, tile_size)
        .select("first")
        .distinct()
    )
    keyed_docs = docs.select(
        document_key(), *alias_passthrough_columns(docs), "text"
    ).dropDuplicates(["document"])
    deduped = keyed_docs.join(canonical_keys.toDF("document"), "document", "left_semi")
    return restored(deduped, docs, col("text"))


def fingerprint(text: Column, shingle_words: int = 4) -> Column:
    """Compute the SimHash: the bits set in over half of the lowercased word shingles' XXH64 hashes."""

    def hash_text(data: bytes) -> int:
        words = data.lower().split()
        shifted_words = (
            islice(words, start, None)
            for start in range(min(shingle_words, len(words)))
        )
        hashes = map(
            xxhash.xxh64_intdigest,
            map(b" ".join, zip(*shifted_words)),
            repeat(HASH_SEED),
        )
        bit_votes = np.zeros(64, np.int64)
        while len(
            hash_batch := np.fromiter(islice(hashes, _SHINGLES_PER_BATCH), "<u8")
        ):
            bits = np.unpackbits(hash_batch.view(np.uint8), bitorder="little").reshape(
                -1, 64
            )
            bit_votes += 2 * bits.sum(axis=0, dtype=np.uint16).astype(np.int64) - len(
                hash_batch
            )
        return int.from_bytes(
            np.packbits(bit_votes > 0, bitorder="little"), "little", signed=True
        )

    def hash_texts(texts: pa.Array) -> pa.Array:
        return pa.array(
            [hash_text(data or b"") for data in texts.to_pylist()], pa.int64()
        )

    return text_udf(hash_texts, "long")(text)


def find_spanning_edges(
    fingerprints: DataFrame, max_distance: int, tile_size: int, scratch: ScratchStore
) -> DataFrame:
    """Return edges that give the same connected components as all pairs within ``max_distance``.

    ``fingerprints`` is a materialized table of distinct ``fingerprint`` values. Each tile pair
    emits a spanning forest instead of every match, so dense clusters produce few edges.
    """
    num_segments = _choose_segment_count(fingerprints.count(), max_distance, tile_size)
    cells = fingerprints.select(
        "fingerprint", _cell(col("fingerprint"), num_segments).alias("cell")
    )
    tile_counts = cells.groupBy("cell").agg(ceil(count("*") / tile_size).alias("tiles"))
    tiles = scratch.store(
        salted_join(cells, tile_counts, ["cell"], ["fingerprint"])
        .groupBy("cell", pmod(xxhash64("fingerprint"), col("tiles")).alias("tile"))
        .agg(collect_list("fingerprint").alias("prints"))
    )
    offsets = long_array(
        offset
        for offset in _neighbour_cell_offsets(num_segments, max_distance)
        if offset >= 0
    )
    tile_keys = tiles.select("cell", "tile")
    pairs = (
        tile_keys.withColumn("step", explode(offsets))
        .withColumn("other_cell", col("cell") + col("step"))
        .join(tile_keys.toDF("other_cell", "other_tile"), "other_cell")
        .filter((col("step") > 0) | (col("tile") <= col("other_tile")))
        .join(tiles, ["cell", "tile"])
    )
    # The comparisons dominate the cost, so Spark must not coalesce these partitions based on size.
    num_partitions = int(
        fingerprints.sparkSession.conf.get("spark.sql.shuffle.partitions")
    )
    join_keys = ["other_cell", "other_tile"]
    pairs = pairs.repartition(num_partitions, *join_keys).join(
        tiles.toDF(*join_keys, "other_prints"), join_keys
    )

    def compare_tile_pairs(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for left, right in zip(batch["prints"], batch["other_prints"]):
                endpoints = compare_tiles(
                    left.values.to_numpy(), right.values.to_numpy(), max_distance
                )
                if len(endpoints[0]):
                    yield pa.record_batch(list(endpoints), names=["one", "other"])

    return pairs.select("prints", "other_prints").mapInArrow(
        compare_tile_pairs, "one long, other long"
    )


def compare_tiles(
    left: np.ndarray, right: np.ndarray, max_distance: int
) -> tuple[np.ndarray, np.ndarray]:
    """Compare all pairs across two tiles and return the edge endpoints of a spanning forest."""
    roots = np.arange(len(left) + len(right))
    batch_size = max(1, _COMPARISONS_PER_BATCH // len(right))
    for start in range(0, len(left), batch_size):
        differing_bits = (left[start : start + batch_size, None] ^ right).view(
            np.uint64
        )
        matches = np.flatnonzero(np.bitwise_count(differing_bits) <= max_distance)
        if len(matches):
            rows, columns = np.divmod(matches, len(right))
            roots = union_sets(roots, start + rows, len(left) + columns)
    fingerprints = np.concatenate([left, right])
    has_edge = fingerprints != fingerprints[roots]
    return fingerprints[has_edge], fingerprints[roots[has_edge]]


def _assign_components(
    docs: DataFrame, shingle_words: int, max_distance: int, tile_size: int
) -> DataFrame:
    """Return each row's ``document`` key, ``fingerprint`` and smallest component key, ``first``."""
    if shingle_words < 1 or not 0 <= max_distance < 64:
        raise ValueError(
            "A shingle needs a word, and the distance must lie between 0 and 63."
        )
    fingerprint_col = fingerprint(col("text"), shingle_words).alias("fingerprint")
    hashed_docs = keep(docs.select(document_key(), fingerprint_col))
    with ScratchStore(docs.sparkSession) as scratch:
        fingerprints = scratch.store(
            hashed_docs.groupBy("fingerprint").agg(F.min("document").alias("first"))
        )
        edges = scratch.store(
            find_spanning_edges(fingerprints, max_distance, tile_size, scratch)
        )
        components = connected_components(edges).toDF("fingerprint", "component")
        members = scratch.store(
            fingerprints.join(components, "fingerprint", "left").withColumn(
                "component", coalesce("component", "fingerprint")
            )
        )
        canonical_keys = members.groupBy("component").agg(F.min("first").alias("first"))
        assignments = keep(
            salted_join(
                members.drop("first"), canonical_keys, ["component"], ["fingerprint"]
            )
        )
    return salted_join(
        hashed_docs, assignments.drop("component"), ["fingerprint"], ["document"]
    )


def _cell(value: Column, num_segments: int) -> Column:
    """Encode the per-segment popcounts of ``value`` as a single cell id."""
    bounds = pairwise(64 * index // num_segments for index in range(num_segments + 1))
    cell = lit(0).cast("long")
    for low, high in bounds:
        segment = shiftrightunsigned(shiftleft(value, 64 - high), 64 - high + low)
        cell = shiftleft(cell, _DIGIT_BITS) + bit_count(segment)
    return cell


def _neighbour_cell_offsets(num_segments: int, max_distance: int) -> list[int]:
    """Return the id offsets to all cells whose popcounts are within L1 distance ``max_distance``."""
    if not num_segments:
        return [0]
    return [
        (higher_digits << _DIGIT_BITS) + delta
        for delta in range(-max_distance, max_distance + 1)
        for higher_digits in _neighbour_cell_offsets(
            num_segments - 1, max_distance - abs(delta)
        )
    ]


def _choose_segment_count(
    num_fingerprints: int, max_distance: int, tile_size: int
) -> int:
    """Return the largest segment count at which a typical fingerprint's cell fills half a tile."""
    for num_segments in range(2, _MAX_SEGMENTS + 1):
        segment_bits = 64 // num_segments
        same_cell_prob = (
            math.comb(2 * segment_bits, segment_bits) / 4**segment_bits
        ) ** num_segments
        is_sparse = num_fingerprints * same_cell_prob < tile_size / 2
        if (
            is_sparse
            or len(_neighbour_cell_offsets(num_segments, max_distance))
            > _MAX_NEIGHBOUR_CELLS
        ):
            return num_segments - 1
    return _MAX_SEGMENTS
