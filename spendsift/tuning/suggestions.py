"""Analyze unmatched expenses to suggest the new rules with the greatest impact."""

from __future__ import annotations

from collections.abc import Sequence
from decimal import Decimal

from pyspark.sql import DataFrame, Row, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_intersect,
    arrays_overlap,
    broadcast,
    col,
    count,
    countDistinct,
    desc,
    explode,
    row_number,
    when,
)

from spendsift.functions.columns import max_by_weight, text_array
from spendsift.functions.money import MONEY_TOTAL, share, total
from spendsift.functions.text import keyword_candidates
from spendsift.operators.categorize import misses
from spendsift.operators.expenses import with_merchant
from spendsift.workspace import materialize

# Candidate words per greedy set cover pass. Grouping by word subset yields at most 2**16 rows.
_MAX_CANDIDATES = 16


def find_top_unmatched_merchants(categorized: DataFrame, top_n: int = 100) -> DataFrame:
    """Return the top merchants by unmatched spend, with their cumulative share of that spend."""
    unmatched = materialize(
        with_merchant(misses(categorized))
        .groupBy("merchant", "source_dir", "existing_category")
        .agg(count("*").alias("misses"), F.sum("spend").alias("spend"))
    )
    sort_order = [desc("spend"), "merchant"]
    rank_window = Window.orderBy(*sort_order)
    total_spend = unmatched.agg(F.sum("spend")).scalar()
    top_merchants = (
        unmatched.filter(col("merchant").isNotNull())
        .groupBy("merchant")
        .agg(F.sum("misses").alias("misses"), F.sum("spend").alias("spend"))
        .orderBy(*sort_order)
        .limit(top_n)
        .withColumn("place", row_number().over(rank_window))
        .withColumn(
            "cumulative_share", share(F.sum("spend").over(rank_window), total_spend)
        )
    )
    top_merchants = materialize(top_merchants)
    # Safe to broadcast: there are at most ``top_n`` rows.
    top_merchant_rows = unmatched.join(
        broadcast(top_merchants), "merchant", "left_semi"
    )
    account_counts = top_merchant_rows.groupBy("merchant").agg(
        countDistinct("source_dir").alias("accounts")
    )
    most_common_labels = (
        top_merchant_rows.groupBy("merchant", "existing_category")
        .agg(F.sum("misses").alias("misses"))
        .groupBy("merchant")
        .agg(max_by_weight("existing_category", "misses").alias("usual_label"))
    )
    return (
        top_merchants.join(account_counts, "merchant")
        .join(most_common_labels, "merchant")
        .select(
            "place",
            "merchant",
            "misses",
            "accounts",
            "spend",
            "usual_label",
            "cumulative_share",
        )
    )


def suggest_keywords(
    categorized: DataFrame,
    labels: DataFrame,
    min_support: int = 3,
    min_agreement: float = 0.8,
) -> DataFrame:
    """Return words in unmatched merchant names that reliably predict a category in manual ``labels``."""
    by_word_and_label = (
        with_merchant(misses(categorized))
        .join(labels, "row_id", "left")
        .groupBy("merchant", "label")
        .count()
        .withColumn("keyword", explode(keyword_candidates("merchant")))
        .groupBy("keyword", "label")
        .agg(F.sum("count").alias("count"))
    )
    labelled_count = when(col("label").isNotNull(), col("count"))
    word_stats = by_word_and_label.groupBy("keyword").agg(
        max_by_weight("label", "count").alias("category"),
        F.sum(labelled_count).alias("support"),
        share(F.max(labelled_count), F.sum(labelled_count)).alias("agreement"),
        F.sum("count").alias("misses_covered"),
    )
    return word_stats.filter(
        (col("support") >= min_support) & (col("agreement") >= min_agreement)
    )


def find_frequent_words(categorized: DataFrame, min_share: float = 0.005) -> DataFrame:
    """Return the words found in at least ``min_share`` of unmatched expenses, with exact counts."""
    merchants = _extract_unmatched_words(categorized)
    total_unmatched = merchants.agg(total("misses")).scalar()
    counts = _count_words(merchants).withColumn("total_misses", total_unmatched)
    return counts.filter(share("misses", "total_misses") >= min_share)


def select_covering_keywords(
    categorized: DataFrame, max_keywords: int = 20
) -> DataFrame:
    """Select keywords by greedy set cover, each covering the most remaining unmatched expenses.

    The result is exactly the greedy solution, but one pass over the merchants can select several
    words. Each pass counts uncovered expenses by the subset of top candidate words they contain.
    Words are selected from those counts for as long as they outrank the best non-candidate word.
    """
    merchants = _extract_unmatched_words(categorized)
    (total_unmatched,) = merchants.agg(total("misses")).first()
    selected: list[tuple[str, int, Decimal]] = []
    while len(selected) < max_keywords:
        selected_words = text_array(word for word, _, _ in selected)
        uncovered = merchants.filter(~arrays_overlap("words", selected_words))
        top_words = (
            _count_words(uncovered)
            .orderBy(desc("misses"), "word")
            .take(_MAX_CANDIDATES + 1)
        )
        if not top_words:
            break
        candidate_subset = array_intersect(
            text_array(row.word for row in top_words[:_MAX_CANDIDATES]), "words"
        )
        subset_counts = uncovered.groupBy(candidate_subset.alias("words")).agg(
            F.sum("misses").alias("misses"), F.sum("spend").alias("spend")
        )
        selected += _select_greedy_within_bound(
            subset_counts.collect(), outsiders=top_words[_MAX_CANDIDATES:]
        )

    rows, covered_count = [], 0
    for round_no, (word, new_misses, new_spend) in enumerate(
        selected[:max_keywords], start=1
    ):
        covered_count += new_misses
        rows.append(
            (round_no, word, new_misses, new_spend, covered_count / total_unmatched)
        )
    schema = (
        "round_no int, keyword string, new_misses bigint, "
        f"new_spend {MONEY_TOTAL}, covered_share double"
    )
    return categorized.sparkSession.createDataFrame(rows, schema)


def _select_greedy_within_bound(
    subset_counts: Sequence[Row], outsiders: Sequence[Row]
) -> list[tuple[str, int, Decimal]]:
    """Greedily select candidate words until a non-candidate in ``outsiders`` could rank higher."""
    selected = []
    while words := {word for row in subset_counts for word in row.words}:
        negated_count, word = min(
            (-sum(row.misses for row in subset_counts if word in row.words), word)
            for word in words
        )
        if any(
            (-non_candidate.misses, non_candidate.word) < (negated_count, word)
            for non_candidate in outsiders
        ):
            break
        selected.append(
            (
                word,
                -negated_count,
                sum(row.spend for row in subset_counts if word in row.words),
            )
        )
        subset_counts = [row for row in subset_counts if word not in row.words]
    return selected


def _extract_unmatched_words(categorized: DataFrame) -> DataFrame:
    """Return each unmatched merchant's candidate ``words``, expense count (``misses``) and ``spend``."""
    return materialize(
        with_merchant(misses(categorized))
        .groupBy("merchant")
        .agg(count("*").alias("misses"), F.sum("spend").alias("spend"))
        .select(keyword_candidates("merchant").alias("words"), "misses", "spend")
    )


def _count_words(merchants: DataFrame) -> DataFrame:
    words = merchants.select(explode("words").alias("word"), "misses")
    return words.groupBy("word").agg(F.sum("misses").alias("misses"))
