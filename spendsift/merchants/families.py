"""Cluster merchants whose names are misspelled or truncated variants of each other.

Two names are linked if both have at least 8 characters and their edit distance is 1, or if the
shorter has at least 12 characters and is a prefix of the longer. To avoid pairwise comparison,
each name generates its prefixes and single-character deletions, which serve as shuffle keys.

Variants are never built as strings. Each has a 128-bit fingerprint, the XOR of one hash per
(character, position) pair, so cumulative XORs yield all of a name's variants in linear time.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bit_xor,
    coalesce,
    col,
    count,
    explode,
    length,
    lit,
    posexplode,
    regexp_extract_all,
    struct,
    when,
    xxhash64,
)

from spendsift.functions.columns import max_by_weight, union_by_name
from spendsift.operators.graphs import connected_components, find_nearest_origins
from spendsift.operators.ordering import number_rows
from spendsift.operators.skew import salted_join
from spendsift.workspace import materialize

MIN_LENGTH_FOR_TYPO = 8
MIN_LENGTH_FOR_TRUNCATION = 12

_VARIANT_KEY = ["form_high", "form_low"]
_CLIQUE_KEY = ["anchor", "tag"]


def build_name_cliques(merchants: DataFrame) -> DataFrame:
    """Return cliques of mutually linked names. ``merchants`` must have an ``id`` column.

    Each row is a ``node`` of the clique keyed by ``anchor`` (one of its members) and ``tag``.
    Names that differ only at the same position form one clique, which avoids enumerating pairs.
    """
    position = col("place")
    is_full_name = col("place") == col("length")
    variants = materialize(
        _hash_name_variants(merchants.filter(length("merchant") >= MIN_LENGTH_FOR_TYPO))
    )
    full_names = variants.filter(is_full_name).select("id", "start.*")

    # Position 0 denotes the full name; any other denotes the name with that character deleted.
    variant_window = Window.partitionBy(_VARIANT_KEY)
    matches = materialize(
        union_by_name(
            [
                variants.select("id", "place", "without.*"),
                full_names.withColumn("place", lit(0)),
            ]
        )
        .withColumns(
            {
                "met": F.min("id").over(variant_window)
                != F.max("id").over(variant_window),
                "shorter": F.max(when(position == 0, col("id"))).over(variant_window),
            }
        )
        .filter(col("met") & (position > 0))
    )
    position_window = Window.partitionBy(*_VARIANT_KEY, "place")
    substitutions = matches.select(
        F.min("id").over(position_window).alias("anchor"),
        (-position).cast("bigint").alias("tag"),
        col("id").alias("node"),
        count("*").over(position_window).alias("size"),
    )

    prefixes = variants.filter(
        (position >= MIN_LENGTH_FOR_TRUNCATION) & ~is_full_name
    ).select("id", "start.*")
    shorter_names = full_names.withColumnRenamed("id", "shorter")
    truncations = salted_join(prefixes, shorter_names, _VARIANT_KEY, ["id"]).select(
        "shorter", "id"
    )
    pairs = (
        matches.select("shorter", "id")
        .dropna()
        .union(truncations)
        .distinct()
        .toDF(*_CLIQUE_KEY)
    )
    return union_by_name(
        [
            substitutions.filter(col("size") > 1).drop("size"),
            pairs.withColumn("node", explode(array(*_CLIQUE_KEY))),
        ]
    )


def merchant_families(totals: DataFrame) -> DataFrame:
    """Group linked merchants into families, each named after the member with the most expenses."""
    merchants = _with_ids(totals)
    components = connected_components(
        build_name_cliques(merchants).select("anchor", "node")
    )
    members = materialize(
        merchants.join(
            components.withColumnRenamed("node", "id"), "id", "left"
        ).withColumn("component", coalesce("component", "id"))
    )
    families = members.groupBy("component").agg(
        max_by_weight("merchant", "expenses").alias("family"),
        count("*").alias("family_size"),
        F.sum("spend").alias("family_spend"),
    )
    return salted_join(members, families, ["component"], ["id"]).select(
        "merchant", "family", "family_size", "family_spend"
    )


def propagate_categories(categories: DataFrame) -> DataFrame:
    """Label each uncategorized merchant from the nearest categorized one by hop count."""
    merchants = _with_ids(categories)
    categorized = merchants.filter(col("category").isNotNull()).select(
        col("id").alias("origin"), col("merchant").alias("from_merchant"), "category"
    )
    cliques = materialize(build_name_cliques(merchants))
    nearest_origins = find_nearest_origins(
        cliques, categorized.select(col("origin").alias("node"))
    )
    propagated = salted_join(
        materialize(nearest_origins), categorized, ["origin"], ["node"]
    )
    uncategorized = merchants.filter(col("category").isNull()).drop("category")
    return uncategorized.join(
        propagated.withColumnRenamed("node", "id"), "id", "left"
    ).select("merchant", "category", "from_merchant", "hops", "expenses", "spend")


def _with_ids(merchants: DataFrame) -> DataFrame:
    """Add a sequential ``id`` column, ordered by merchant name."""
    return materialize(number_rows(merchants, ["merchant"], name="id"))


def _hash_name_variants(names: DataFrame) -> DataFrame:
    """Fingerprint the prefix and deletion variants at each character position of each name.

    ``start`` hashes the prefix ending at position ``place``, and ``without`` hashes the name with
    that character deleted.
    """
    chars = names.repartition("id").select(
        "id",
        posexplode(regexp_extract_all("merchant", lit("(?s)."), 0)).alias(
            "before", "letter"
        ),
    )
    name_window = Window.partitionBy("id").orderBy("before")
    running_window = name_window.rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    full_window = name_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    prefix_cols, deletion_cols = [], []
    for seed, col_name in enumerate(_VARIANT_KEY):
        char_hash = xxhash64(lit(seed), "letter", col("before") + 1)
        shifted_xor = bit_xor(xxhash64(lit(seed), "letter", "before"))
        prefix_hash = bit_xor(char_hash).over(running_window)
        suffix_hash = shifted_xor.over(full_window).bitwiseXOR(
            shifted_xor.over(running_window)
        )
        prefix_cols.append(prefix_hash.alias(col_name))
        deletion_cols.append(
            prefix_hash.bitwiseXOR(char_hash).bitwiseXOR(suffix_hash).alias(col_name)
        )
    return chars.select(
        "id",
        (col("before") + 1).alias("place"),
        count("*").over(full_window).alias("length"),
        struct(*prefix_cols).alias("start"),
        struct(*deletion_cols).alias("without"),
    )
