"""Detection and removal of duplicate spending caused by copied files or overlapping exports."""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, octet_length, sha2, struct

from spendsift.functions.columns import max_by_weight
from spendsift.operators.expenses import filter_valid_dates
from spendsift.operators.graphs import connected_components
from spendsift.operators.ordering import number_rows
from spendsift.operators.skew import salted_join
from spendsift.schema import SOURCE_KEYS
from spendsift.sources.archives import filter_csv_files
from spendsift.workspace import materialize

# Natural key that identifies the same transaction across exports of one account.
TRANSACTION_KEYS = ("source_dir", "posted_date", "description_clean", "signed_amount")


class DeduplicationResult(NamedTuple):
    """Kept and dropped expenses, both with ``files_seen``. Dropped rows also have ``kept_file``."""

    kept: DataFrame
    dropped: DataFrame


def drop_overlap_repeats(expenses_df: DataFrame) -> DeduplicationResult:
    """Deduplicate across files, keeping each transaction in the file where it occurs most often.

    Identical rows within one statement are separate purchases; the same rows in an overlapping
    export are duplicates. Undated expenses cannot be compared and are always kept.
    """
    expenses_df = materialize(expenses_df)
    duplicate_keys_df = (
        filter_valid_dates(expenses_df)
        .groupBy(*TRANSACTION_KEYS, "source_file")
        .count()
        .groupBy(*TRANSACTION_KEYS)
        .agg(
            max_by_weight("source_file", "count").alias("kept_file"),
            count("*").alias("files_seen"),
        )
        .filter(col("files_seen") > 1)
    )
    joined_df = salted_join(
        expenses_df,
        materialize(duplicate_keys_df),
        TRANSACTION_KEYS,
        expenses_df.columns,
        "left",
    )
    joined_df = joined_df.fillna({"files_seen": 1}).select(
        *expenses_df.columns, "files_seen", "kept_file"
    )
    is_kept = coalesce("kept_file", "source_file") == col("source_file")
    return DeduplicationResult(
        joined_df.filter(is_kept).drop("kept_file"), joined_df.filter(~is_kept)
    )


def find_overlap_groups(expenses_df: DataFrame) -> DataFrame:
    """Group the files of each account that share transactions, directly or transitively.

    Each file containing a transaction gets an edge to only the first file containing it. This
    yields the same connected components as adding an edge for every pair.
    """
    comparable_df = filter_valid_dates(expenses_df).filter(col("description") != "")
    transactions_df = materialize(
        comparable_df.select(*TRANSACTION_KEYS, "source_file", "source_row")
    )
    shared_keys_df = (
        transactions_df.groupBy(*TRANSACTION_KEYS)
        .agg(
            F.min("source_file").alias("first_file"),
            F.max("source_file").alias("last_file"),
        )
        .filter(col("first_file") != col("last_file"))
    )
    edges_df = materialize(
        salted_join(
            transactions_df,
            materialize(shared_keys_df),
            TRANSACTION_KEYS,
            ["source_file", "source_row"],
        )
        .groupBy(*SOURCE_KEYS, "first_file")
        .count()
    )
    nodes_df = edges_df.groupBy(*SOURCE_KEYS).agg(
        F.sum("count").alias("shared_expenses")
    )
    nodes_df = materialize(number_rows(nodes_df, SOURCE_KEYS, name="node"))
    target_nodes_df = nodes_df.select(*SOURCE_KEYS, "node").toDF(
        "source_dir", "first_file", "first"
    )
    indexed_edges_df = salted_join(
        edges_df, target_nodes_df, ["source_dir", "first_file"], ["source_file"]
    )
    components_df = connected_components(
        indexed_edges_df.join(nodes_df, list(SOURCE_KEYS)).select("node", "first")
    )
    members_df = materialize(nodes_df.join(components_df, "node"))
    groups_df = members_df.groupBy("component").agg(
        F.min("source_file").alias("group_file"), count("*").alias("group_size")
    )
    return salted_join(members_df, groups_df, ["component"], ["source_file"]).select(
        *SOURCE_KEYS, "group_file", "group_size", "shared_expenses"
    )


def find_duplicate_files(files_df: DataFrame) -> DataFrame:
    """Return CSV files that have a byte-for-byte copy, marking the earliest as the original.

    Only SHA-256 digests are shuffled, never the content.
    """
    content_keys = ["digest", "size_bytes"]
    digests_df = filter_csv_files(files_df).select(
        "file_path",
        "modified_at",
        sha2("file_bytes", 256).alias("digest"),
        octet_length("file_bytes").cast("bigint").alias("size_bytes"),
    )
    digests_df = materialize(digests_df.filter(col("size_bytes") > 0))
    earliest_path = F.min(struct("modified_at", "file_path"))["file_path"]
    groups_df = digests_df.groupBy(content_keys).agg(
        earliest_path.alias("original_path"), count("*").alias("copies")
    )
    return salted_join(
        digests_df, groups_df.filter(col("copies") > 1), content_keys, ["file_path"]
    ).select(
        "file_path",
        "original_path",
        (col("file_path") == col("original_path")).alias("is_original"),
        "copies",
        "size_bytes",
    )
