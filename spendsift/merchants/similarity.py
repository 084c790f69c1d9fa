"""Fuzzy-match uncategorized merchants to categorized merchants by name.

Similarity is the Jaccard index of two names' character trigrams. Candidates come from MinHash
LSH: each band orders the trigrams by a different hash, and names with the same first few trigrams
share a bucket. Oversized buckets are split by using a longer prefix of that ordering, as in
Bawa et al., "LSH Forest" (2005), so common words do not cause a quadratic number of comparisons.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    array_intersect,
    bool_and,
    col,
    count_if,
    explode,
    length,
    lit,
    monotonically_increasing_id,
    sequence,
    size,
    sort_array,
    struct,
    transform,
    when,
    xxhash64,
)

from spendsift.functions.columns import union_by_name
from spendsift.functions.text import char_ngrams
from spendsift.operators.skew import (
    SkewAwareRows,
    salted_join,
    repartition_if_underparallelized,
)
from spendsift.workspace import materialize

# These settings give at least 97% recall at similarity 0.7, and higher recall for closer names.
BANDS = 24
INITIAL_BAND_DEPTH = 4
# Buckets with more categorized names than this are split further.
BUCKET_SIZE = 32


def find_similar_merchants(
    categories: DataFrame, min_similarity: float = 0.7, num_bands: int = BANDS
) -> DataFrame:
    """Match each uncategorized merchant to its most similar categorized LSH candidate.

    Similarities are exact; only the search is approximate. Increase ``num_bands`` to improve recall.
    """
    trigram_hashes = transform(
        char_ngrams("merchant", lit(3)), lambda gram: xxhash64(gram)
    )
    names = materialize(
        categories.filter(length("merchant") >= 3).select(
            monotonically_increasing_id().alias("id"),
            "merchant",
            "category",
            array_distinct(trigram_hashes).alias("grams"),
        )
    )
    candidates = names.toDF("partner", "similar_merchant", "category", "partner_grams")
    pairs = salted_join(
        _generate_candidate_pairs(names, num_bands), candidates, ["partner"], ["id"]
    )
    intersection_size = col("shared")
    similarity = intersection_size / (
        size("grams") + size("partner_grams") - intersection_size
    )
    sort_key = struct(
        (-col("similarity")).alias("rank"), "similar_merchant", "category"
    )
    return (
        pairs.join(names.drop("category"), "id")
        .withColumn("shared", size(array_intersect("grams", "partner_grams")))
        .withColumn("similarity", similarity)
        .groupBy("merchant")
        .agg(F.min(sort_key).alias("best"), F.max("similarity").alias("similarity"))
        .filter(col("similarity") >= min_similarity)
        .select("merchant", "best.similar_merchant", "similarity", "best.category")
    )


def _generate_candidate_pairs(names: DataFrame, num_bands: int) -> DataFrame:
    """Return distinct same-bucket pairs of uncategorized ``id`` and categorized ``partner``."""
    band = col("band")
    is_categorized = col("is_known")
    # A name with fewer trigrams than the depth can only collide with identical trigram sets, so
    # the shortest names get a second set of bands with the depth reduced by one.
    bands_per_name = when(size("grams") <= INITIAL_BAND_DEPTH, 2 * num_bands).otherwise(
        num_bands
    )
    depth_reduction = (band > num_bands).cast("int")
    entries = repartition_if_underparallelized(names, "id").select(
        "id",
        col("category").isNotNull().alias("is_known"),
        "grams",
        explode(sequence(lit(1), bands_per_name)).alias("band"),
    )
    sorted_hashes = sort_array(transform("grams", lambda gram: xxhash64(band, gram)))
    pair_dfs = []
    depth = INITIAL_BAND_DEPTH
    while True:
        bucketed = materialize(
            entries.select(
                "id",
                "is_known",
                "band",
                xxhash64(F.slice(sorted_hashes, 1, depth - depth_reduction)).alias(
                    "bucket"
                ),
                (size("grams") >= depth - depth_reduction).alias("can_split"),
            )
        )
        skew_aware_rows = SkewAwareRows(bucketed, ["bucket"])
        mixed_buckets = (
            bucketed.groupBy("bucket")
            .agg(
                count_if(is_categorized).alias("known"),
                F.min(when(is_categorized, col("id"))).alias("delegate"),
                bool_and(is_categorized).alias("all_known"),
            )
            .filter((col("known") > 0) & ~col("all_known"))
        )
        collisions = materialize(skew_aware_rows.join(mixed_buckets, ["id"]))
        is_oversized = col("known") > BUCKET_SIZE
        candidates = collisions.filter(
            is_categorized & (~is_oversized | (col("id") == col("delegate")))
        )
        candidates = candidates.select("bucket", col("id").alias("partner"))
        pairs = salted_join(
            collisions.filter(~is_categorized), candidates, ["bucket"], ["id"]
        )
        pair_dfs.append(pairs.select("id", "partner"))

        # Names that cannot be split have identical trigrams, so one representative is enough.
        to_split = collisions.filter(is_oversized & col("can_split")).select(
            "id", "is_known", "band"
        )
        if to_split.isEmpty():
            return materialize(union_by_name(pair_dfs).distinct())
        entries = to_split.join(names.select("id", "grams"), "id")
        depth += depth // 2
