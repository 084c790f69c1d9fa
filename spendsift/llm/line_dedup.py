"""Corpus-wide exact and near-duplicate line removal, using only DataFrame operations.

Identical lines collapse into one graph node, keyed by a 64-bit hash. MinHash LSH groups similar
nodes into buckets, and the exact Jaccard similarity of their character shingles confirms each edge.
To avoid an all-pairs comparison within a bucket, members are first compared with its most central
line (the leader), and only those still in different clusters are compared with each other.
Sketch-based filters prune pairs far below the threshold before the exact check.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_except,
    array_join,
    array_min,
    coalesce,
    col,
    collect_list,
    count,
    count_if,
    explode,
    first,
    greatest,
    least,
    lit,
    posexplode,
    sequence,
    size,
    split,
    struct,
    transform,
    when,
    xxhash64,
    zip_with,
)

from spendsift.functions.columns import evaluate_once
from spendsift.llm.documents import document_key, restored, alias_passthrough_columns
from spendsift.llm.line_sketches import (
    LineSimilarity,
    build_shingle_bitmaps,
    passes_bitmap_filter,
    signatures,
    passes_signature_filter,
    verified,
)
from spendsift.llm.scratch import ScratchStore, keep
from spendsift.llm.union_find import find_roots, with_root
from spendsift.operators.skew import SkewAwareRows, salted_join

# A bucket is dense when at least this many lines resemble its leader (e.g. they share a passage).
# Signatures cannot distinguish such lines, so the bitmap filter is worth its cost.
DENSE_BUCKET = 3


def dedup_lines(
    docs: DataFrame, similarity: LineSimilarity = LineSimilarity()
) -> DataFrame:
    """Deduplicate lines and return ``doc_id``, ``text``, ``n_lines`` and ``removed_lines``.

    For each connected component of near-duplicate lines, only the first occurrence in the document
    with the smallest id is kept. Text is split on line feeds, and blank lines are always kept.
    ``text`` is the remaining text, and ``removed_lines`` holds zero-based line numbers.

    Null text stays null and has no lines. Null ids sort last, and ties on id are broken by text
    hash. Each input row produces one output row; rows with the same id and text count as one
    document and get the same result. Empty input produces empty output.
    """
    deduped = _apply_line_removals(
        docs.select(document_key(), "text"), _select_lines_to_keep(docs, similarity)
    )
    return deduped.select("document.doc_id", "text", "n_lines", "removed_lines")


def drop_repeated_lines(
    docs: DataFrame, similarity: LineSimilarity = LineSimilarity()
) -> DataFrame:
    """Deduplicate ``text`` as in ``dedup_lines``, preserving all rows and columns of ``docs``."""
    rows = docs.select(document_key(), *alias_passthrough_columns(docs), "text")
    return restored(
        _apply_line_removals(rows, _select_lines_to_keep(docs, similarity)),
        docs,
        col("text"),
    )


def _select_lines_to_keep(docs: DataFrame, similarity: LineSimilarity) -> DataFrame:
    """Return, per ``document``, the line numbers that occur first in their cluster (``firsts``)."""
    texts = evaluate_once(docs.select("doc_id", "text"), document=document_key())
    # Caching preserves the partitioning by line_id, so the line text is shuffled only once.
    lines = (
        texts.select(
            "document", posexplode(split("text", "\n")).alias("line_no", "line")
        )
        .filter(~_is_blank(col("line")))
        .groupBy(xxhash64("line").alias("line_id"))
        .agg(
            first("line").alias("line"),
            F.min(struct("document", "line_no")).alias("at"),
        )
        .persist()
    )
    try:
        with ScratchStore(docs.sparkSession) as scratch:
            clustered = scratch.store(
                _cluster_similar_lines(lines, similarity, scratch)
            )
            representatives = clustered.groupBy("root").agg(F.min("at").alias("at"))
            singletons = lines.join(clustered, "line_id", "left_anti")
            first_occurrences = singletons.select("at.*").union(
                representatives.select("at.*")
            )
            return keep(
                first_occurrences.groupBy("document").agg(
                    collect_list("line_no").alias("firsts")
                )
            )
    finally:
        lines.unpersist()


def _cluster_similar_lines(
    lines: DataFrame, similarity: LineSimilarity, scratch: ScratchStore
) -> DataFrame:
    """Return ``line_id``, ``at`` and the cluster ``root`` for each line with a near duplicate."""
    line_signatures = scratch.store(signatures(lines, similarity))
    collisions = scratch.store(_find_colliding_buckets(line_signatures))
    collision_counts = collisions.groupBy("line_id").agg(F.sum("size").alias("mates"))
    candidates = scratch.store(
        collision_counts.join(line_signatures, "line_id").join(lines, "line_id")
    )
    scratch.drop(line_signatures)
    texts = candidates.select("line_id", "line")
    non_leaders = scratch.store(
        _assign_bucket_leaders(collisions, candidates, similarity, scratch)
    )

    close_to_leader = non_leaders.filter("is_close")
    leader_pairs = close_to_leader.select(
        "line_id", col("leader").alias("other_id")
    ).distinct()
    initial_roots = find_roots(verified(leader_pairs, texts, similarity), scratch)

    large_buckets = non_leaders.filter(col("size") > 2).select(
        "bucket", "line_id", "is_close"
    )
    members = scratch.store(
        with_root(large_buckets, initial_roots, "line_id", "bucket")
    )
    pairs = _generate_cross_cluster_pairs(members, candidates, similarity, scratch)
    merged_roots = find_roots(
        verified(pairs, texts, similarity).select("root", "other_root"), scratch
    )
    remapped = with_root(
        initial_roots.toDF("node", "former"), merged_roots, "former", "node"
    )
    node_roots = remapped.select("node", "root").union(merged_roots)
    roots = node_roots.select(
        explode(array("node", "root")).alias("line_id"), "root"
    ).distinct()
    return roots.join(candidates.select("line_id", "at"), "line_id")


def _find_colliding_buckets(signed: DataFrame) -> DataFrame:
    """Return ``bucket``, ``size`` and ``line_id`` for each member of a multi-line bucket."""
    members = signed.select("line_id", explode("buckets").alias("bucket"))
    unskewed, skewed = SkewAwareRows(members, ["bucket"]).split()
    with_size = unskewed.withColumn(
        "size", count("*").over(Window.partitionBy("bucket"))
    )
    if skewed is not None:
        sizes = skewed.groupBy("bucket").agg(count("*").alias("size"))
        with_size = with_size.unionByName(
            salted_join(skewed, sizes, ["bucket"], ["line_id"])
        )
    return with_size.filter(col("size") > 1)


def _assign_bucket_leaders(
    collisions: DataFrame,
    candidates: DataFrame,
    similarity: LineSimilarity,
    scratch: ScratchStore,
) -> DataFrame:
    """Pick a ``leader`` for each bucket and attach it to the bucket's other lines.

    The leader is the line with the most collisions (``mates``); ties go to the shortest line.
    """
    lines = candidates.selectExpr(
        "line_id", "signature", "mates", "octet_length(line) AS bytes"
    )
    members = scratch.store(collisions.join(lines, "line_id"))
    ranking_key = struct("mates", -col("bytes"), "line_id", "signature")
    leaders = members.groupBy("bucket").agg(F.max(ranking_key).alias("best"))
    is_close = passes_signature_filter(
        col("signature"), col("best.signature"), similarity
    )
    return (
        salted_join(members, leaders, ["bucket"], ["line_id"])
        .withColumns({"leader": col("best.line_id"), "is_close": is_close})
        .filter(col("line_id") != col("leader"))
        .select("bucket", "size", "line_id", "leader", "is_close")
    )


def _generate_cross_cluster_pairs(
    members: DataFrame,
    candidates: DataFrame,
    similarity: LineSimilarity,
    scratch: ScratchStore,
) -> DataFrame:
    """Pair each line outside its bucket's largest cluster with likely matches in other clusters."""
    multi_cluster_buckets = (
        members.groupBy("bucket", "root")
        .agg(count("*").alias("lines"), count_if("is_close").alias("close"))
        .groupBy("bucket")
        .agg(
            F.max(struct("lines", "root"))["root"].alias("largest"),
            (F.sum("close") >= DENSE_BUCKET).alias("is_dense"),
            count("*").alias("sets"),
        )
        .filter(col("sets") > 1)
    )
    members = scratch.store(
        salted_join(members, multi_cluster_buckets, ["bucket"], ["line_id"])
    )
    bitmaps = build_shingle_bitmaps(
        candidates.join(members.filter("is_dense"), "line_id", "left_semi"), similarity
    )
    sketches = candidates.select("line_id", "signature", "buckets").join(
        bitmaps, "line_id", "left"
    )
    members = scratch.store(members.join(sketches, "line_id"))

    probe_struct = struct("line_id", "root", "signature", "buckets", "bitmap").alias(
        "stray"
    )
    probes = members.filter(col("root") != col("largest")).select(
        "bucket", probe_struct
    )
    # Emit a pair that collides in several buckets only once, from the lowest bucket id.
    shared_buckets = zip_with(
        "buckets", "stray.buckets", lambda left, right: when(left == right, left)
    )
    pairs = salted_join(members, probes, ["bucket"], ["line_id"]).filter(
        ((col("root") == col("largest")) | (col("root") < col("stray.root")))
        & passes_signature_filter(col("signature"), col("stray.signature"), similarity)
        & (col("bucket") == array_min(shared_buckets))
        & passes_bitmap_filter(col("bitmap"), col("stray.bitmap"), similarity)
    )
    endpoints = struct("line_id", "root"), struct("stray.line_id", "stray.root")
    ordered = pairs.select(
        greatest(*endpoints).alias("one"), least(*endpoints).alias("other")
    )
    flattened = ordered.select("one.*", "other.*").toDF(
        "line_id", "root", "other_id", "other_root"
    )
    return flattened.distinct()


def _apply_line_removals(rows: DataFrame, kept: DataFrame) -> DataFrame:
    """Drop non-blank lines not listed in ``kept``, and add ``n_lines`` and ``removed_lines``."""
    lines = col("lines")
    removed = col("removed_lines")
    empty_array = array().cast("array<int>")
    non_blank_indices = array_compact(
        transform(lines, lambda line, i: when(~_is_blank(line), i))
    )
    with_lines = evaluate_once(
        rows.join(kept, "document", "left"), lines=split("text", "\n")
    )
    duplicate_indices = array_except(
        coalesce(non_blank_indices, empty_array), coalesce("firsts", empty_array)
    )
    remaining_indices = array_except(sequence(lit(0), size(lines) - 1), removed)
    deduped_text = array_join(transform(remaining_indices, lambda i: lines[i]), "\n")
    return evaluate_once(with_lines, removed_lines=duplicate_indices).withColumns(
        {
            "text": when(size(removed) > 0, deduped_text).otherwise(col("text")),
            "n_lines": greatest(size(lines), lit(0)).cast("long"),
        }
    )


def _is_blank(line: Column) -> Column:
    # The cheap first-character check short-circuits the regex for almost every line.
    return (F.ascii(line) <= ord(" ")) & ~line.rlike(r"\S")
