"""Compare lines by character shingles: MinHash signatures, bitmap filter and exact Jaccard."""

from __future__ import annotations

import math
import random
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_intersect,
    array_union,
    bit_count,
    ceil,
    coalesce,
    col,
    encode,
    explode,
    expr,
    greatest,
    length,
    lit,
    sequence,
    shiftright,
    struct,
    substring,
    transform,
    xxhash64,
    zip_with,
)

from spendsift.functions.columns import evaluate_once
from spendsift.llm.documents import bind_once

# Shingling uses fixed-width encodings for constant-time character access. UTF-16 hashes faster
# and counts only rare characters (surrogate pairs) twice, which is acceptable for a signature.
_EXACT_WIDTH, _SIGNATURE_WIDTH = 4, 2
_ENCODINGS = {_EXACT_WIDTH: "UTF-32", _SIGNATURE_WIDTH: "UTF-16LE"}
_NIBBLES_PER_LONG = 16
_NIBBLE_LOW_BIT_MASK = 0x1111111111111111
# Allowed shortfall in signature agreement, in standard deviations from the mean at the threshold.
_SIGNATURE_SLACK = 3.5
_BITMAP_LONGS = 64


@dataclass(frozen=True)
class LineSimilarity:
    """Similarity threshold and MinHash LSH parameters for near-duplicate line detection.

    Lines with similarity s share a bucket with probability ``1 - (1 - s**band_rows) ** bands``: by
    default 99.5% at the threshold and 99.998% at 0.9. A line shorter than ``shingle_chars`` is
    treated as a single shingle.
    """

    shingle_chars: int = 8
    threshold: float = 0.8
    bands: int = 10
    band_rows: int = 4

    @property
    def rows(self) -> int:
        """Number of MinHash rows in a signature."""
        return self.bands * self.band_rows


def signatures(lines: DataFrame, similarity: LineSimilarity) -> DataFrame:
    """Compute the LSH ``buckets`` (one per band) and compact ``signature`` for each ``line_id``.

    Uses one-permutation hashing: each shingle is hashed once, and the hash selects its MinHash row.
    Empty rows are filled from the others in a per-row order (Shrivastava, "Optimal Densification
    for Fast and Accurate Minwise Hashing", 2017). Shingles exist only inside one code-generated
    loop and are never shuffled. ``signature`` stores four bits per row.
    """
    rows = range(similarity.rows)
    row_index = shiftright(col("shingle").bitwiseAND(0xFFFF) * len(rows), 16)
    min_hashes = (
        _explode_shingles(lines, similarity, _SIGNATURE_WIDTH)
        .withColumn("row", row_index)
        .groupBy("line_id")
        .agg(
            *(
                expr(f"min(shingle) FILTER (WHERE row = {row}) AS row{row}")
                for row in rows
            )
        )
    )

    def densify(row: int) -> Column:
        fallback_rows = random.Random(row).sample(rows, len(rows))
        return expr(f"coalesce({', '.join(f'row{i}' for i in [row, *fallback_rows])})")

    def pack_nibbles(chunk: range) -> Column:
        return expr(
            " | ".join(
                f"(row{row} >> 16 & 15) << {4 * chunk.index(row)}" for row in chunk
            )
        )

    buckets = (
        xxhash64(lit(band), *(f"row{row}" for row in rows[band :: similarity.bands]))
        for band in range(similarity.bands)
    )
    signature_words = (
        pack_nibbles(rows[start:][:_NIBBLES_PER_LONG])
        for start in rows[::_NIBBLES_PER_LONG]
    )
    return min_hashes.withColumns({f"row{row}": densify(row) for row in rows}).select(
        "line_id",
        array(*buckets).alias("buckets"),
        array(*signature_words).alias("signature"),
    )


def passes_signature_filter(
    left: Column, right: Column, similarity: LineSimilarity
) -> Column:
    """Check whether two signatures agree enough for their lines to possibly meet the threshold.

    The false negative rate is below 0.1% for pairs exactly at the threshold.
    """
    rows = similarity.rows
    max_distance = 1 - similarity.threshold
    mismatches = lit(0)
    for i in range(math.ceil(rows / _NIBBLES_PER_LONG)):
        bits = left[i].bitwiseXOR(right[i])
        for shift in (2, 1):
            bits = bits.bitwiseOR(shiftright(bits, shift))
        mismatches += bit_count(bits.bitwiseAND(_NIBBLE_LOW_BIT_MASK))
    stddev = math.sqrt(rows * max_distance * similarity.threshold)
    return mismatches <= math.ceil(rows * max_distance + _SIGNATURE_SLACK * stddev)


def build_shingle_bitmaps(lines: DataFrame, similarity: LineSimilarity) -> DataFrame:
    """Build a ``bitmap`` per ``line_id``: the count of ``shingles``, and a bit set for each."""
    bitmap_words = (
        expr(f"coalesce(bit_or(bit) FILTER (WHERE word = {word}), 0)")
        for word in range(_BITMAP_LONGS)
    )
    bits = _explode_shingles(lines, similarity, _EXACT_WIDTH).selectExpr(
        "line_id",
        "1L << int(shingle & 63) AS bit",
        f"pmod(shingle >> 6, {_BITMAP_LONGS}) AS word",
    )
    bitmap = struct(F.count("*").alias("shingles"), array(*bitmap_words).alias("bits"))
    return bits.groupBy("line_id").agg(bitmap.alias("bitmap"))


def passes_bitmap_filter(
    left: Column, right: Column, similarity: LineSimilarity
) -> Column:
    """Return false only if the lines cannot meet the threshold; true if either bitmap is null.

    Each differing bit implies a shingle present in only one of the lines (Sandes, Teodoro and Melo,
    "Bitmap Filter", 2017).
    """
    bit_counts = zip_with(
        left["bits"], right["bits"], lambda a, b: bit_count(a.bitwiseXOR(b))
    )
    hamming_distance = aggregate(bit_counts, lit(0), lambda acc, count: acc + count)
    max_diff_ratio = (1 - similarity.threshold) / (1 + similarity.threshold)
    max_distance = ceil(max_diff_ratio * (left["shingles"] + right["shingles"]))
    return coalesce(hamming_distance <= max_distance, lit(True))


def verified(
    pairs: DataFrame, texts: DataFrame, similarity: LineSimilarity
) -> DataFrame:
    """Keep the ``line_id``, ``other_id`` pairs whose exact Jaccard similarity meets the threshold."""

    def hash_shingles(chars: Column) -> Column:
        starts = _shingle_starts(chars, similarity, _EXACT_WIDTH)
        return transform(
            starts, lambda start: _hash_shingle(chars, start, similarity, _EXACT_WIDTH)
        )

    joined = pairs.join(texts.toDF("other_id", "other_line"), "other_id").join(
        texts, "line_id"
    )
    left, right = (
        encode(name, _ENCODINGS[_EXACT_WIDTH]) for name in ("line", "other_line")
    )
    joined = evaluate_once(
        joined, one=bind_once(left, hash_shingles), two=bind_once(right, hash_shingles)
    )
    joined = evaluate_once(joined, shared=F.size(array_intersect("one", "two")))
    # The array sizes include repeated shingles, so they give a lower bound on the similarity.
    # The union is built only when that bound is inconclusive.
    intersection_size = col("shared")
    union_sizes = F.size("one") + F.size("two") - intersection_size, F.size(
        array_union("one", "two")
    )
    passes_bound, passes_exact = (
        intersection_size / size >= similarity.threshold for size in union_sizes
    )
    return joined.filter(passes_bound | passes_exact).select(*pairs.columns)


def _explode_shingles(
    lines: DataFrame, similarity: LineSimilarity, width: int
) -> DataFrame:
    chars = col("chars")
    return (
        evaluate_once(lines, chars=encode("line", _ENCODINGS[width]))
        .withColumn("start", explode(_shingle_starts(chars, similarity, width)))
        .select(
            "line_id",
            _hash_shingle(chars, col("start"), similarity, width).alias("shingle"),
        )
    )


def _shingle_starts(chars: Column, similarity: LineSimilarity, width: int) -> Column:
    last_start = length(chars) - width * similarity.shingle_chars + 1
    return sequence(lit(1), greatest(last_start, lit(1)), lit(width))


def _hash_shingle(
    chars: Column, start: Column, similarity: LineSimilarity, width: int
) -> Column:
    return xxhash64(substring(chars, start, width * similarity.shingle_chars))
