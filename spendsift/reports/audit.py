"""Audit tables for keyword rule matches, misses and coverage."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import replace
from fractions import Fraction
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, when

from spendsift.functions.columns import union_by_name
from spendsift.functions.money import total
from spendsift.operators.categorize import (
    LABEL_COLUMNS,
    Rulebook,
    filter_matched,
    misses,
)
from spendsift.operators.expenses import find_numbered_expenses
from spendsift.reports.summaries import expense_count
from spendsift.schema import SOURCE_KEYS
from spendsift.sinks.csv_reports import Report
from spendsift.workspace import materialize

# Columns of the categorized expenses that the audit tables require.
AUDIT_COLUMNS = (
    *SOURCE_KEYS,
    "row_index",
    "description",
    "existing_category",
    *LABEL_COLUMNS,
)


class CategorizationResult(NamedTuple):
    """The numbered, categorized ``expenses`` and their three ``audit`` reports."""

    expenses: DataFrame
    audit: dict[str, Report]


def categorize_with_audit(
    raw_df: DataFrame, rulebook: Rulebook, columns: Sequence[str] | None = None
) -> CategorizationResult:
    """Categorize and materialize expenses once. ``columns`` limits the non-audit columns stored."""
    categorized_df = rulebook.categorize(find_numbered_expenses(raw_df))
    stored_columns = dict.fromkeys(
        [*(columns or categorized_df.columns), *AUDIT_COLUMNS]
    )
    categorized_df = materialize(categorized_df.select(*stored_columns))
    return CategorizationResult(
        categorized_df, build_audit_reports(categorized_df, rulebook)
    )


def build_audit_reports(
    categorized_df: DataFrame,
    rulebook: Rulebook,
    aggregates_df: DataFrame | None = None,
) -> dict[str, Report]:
    """Build audit reports from materialized, numbered expenses, reusing any given aggregates."""
    match_counts = _count_matches(
        categorized_df if aggregates_df is None else aggregates_df
    )
    return {
        "rule_matches": replace(
            rule_matches(categorized_df), places=match_counts.expenses
        ),
        "rule_misses": replace(
            rule_misses(categorized_df), places=match_counts.expenses
        ),
        "rule_summary": _build_rule_summary(match_counts, rulebook),
    }


def rule_matches(categorized_df: DataFrame) -> Report:
    """Report the numbered expenses that matched a rule, with the keyword and resulting group."""
    matched_df = filter_matched(categorized_df).select(
        *SOURCE_KEYS,
        "row_index",
        "description",
        "matched_category",
        "matched_keyword",
        col("category_group").alias("final_category"),
    )
    return Report(matched_df, ["row_index"])


def rule_misses(categorized_df: DataFrame) -> Report:
    """Report the numbered expenses that matched no rule, with the reason and fallback group."""
    reason = when(col("description") == "", "empty_description").otherwise(
        "no_keyword_match"
    )
    unmatched_df = misses(categorized_df).select(
        *SOURCE_KEYS,
        "row_index",
        "description",
        "existing_category",
        col("category_group").alias("final_category"),
        reason.alias("reason"),
    )
    return Report(unmatched_df, ["row_index"])


def rule_summary(categorized_df: DataFrame, rulebook: Rulebook) -> Report:
    """Report match counts per rule category, including unused ones, and overall rule coverage."""
    return _build_rule_summary(_count_matches(categorized_df), rulebook)


def percentage(numerator: int, denominator: int) -> float:
    """Return a percentage rounded half to even at two decimals, or 0 if the denominator is 0."""
    return (
        float(round(Fraction(100 * numerator, denominator), 2)) if denominator else 0.0
    )


class _MatchCounts(NamedTuple):
    by_category: DataFrame
    expenses: int
    matched: int


def _count_matches(categorized_df: DataFrame) -> _MatchCounts:
    count_expr = expense_count(categorized_df).alias("count")
    counts_df = categorized_df.groupBy(col("matched_category").alias("category")).agg(
        count_expr
    )
    if "tallied" not in categorized_df.columns:
        counts_df = materialize(counts_df)
    matched_count = when(col("category").isNotNull(), col("count"))
    return _MatchCounts(
        counts_df, *counts_df.agg(total("count"), total(matched_count)).first()
    )


def _build_rule_summary(match_counts: _MatchCounts, rulebook: Rulebook) -> Report:
    rules_df = rulebook.keyword_rules.select("category", "priority")
    summary_df = (
        union_by_name([rules_df, match_counts.by_category.dropna()])
        .groupBy("category")
        .agg(
            F.min("priority").alias("priority"),
            total("count").alias("rule_hits"),
            lit(match_counts.expenses).cast("bigint").alias("total_rows"),
            lit(percentage(match_counts.matched, match_counts.expenses)).alias(
                "rule_coverage_pct"
            ),
        )
    )
    return Report(summary_df, ["priority", "category"])
