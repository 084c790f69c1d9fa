"""Rule tuning reports, exposed as queries over a dataset directory."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from spendsift.dataset import Dataset
from spendsift.functions.money import cast_decimals_to_double
from spendsift.tuning import reviews, suggestions, usage


def large_rulebook_usage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count matches and top-priority matches for the draft rulebook's thousands of keywords."""
    dataset = Dataset(spark, data_dir)
    return cast_decimals_to_double(
        usage.compute_rule_usage(dataset.expenses, dataset.draft_rulebook.keywords)
    )


def shadowed_keywords(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find draft keywords shadowed by another rule and count the expenses affected."""
    dataset = Dataset(spark, data_dir)
    return usage.find_shadowed_rules(dataset.expenses, dataset.draft_rulebook.keywords)


def rule_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find categories that match the same expenses, to help review rule priorities."""
    dataset = Dataset(spark, data_dir)
    return cast_decimals_to_double(
        usage.rule_conflicts(dataset.expenses, dataset.rulebook.keywords)
    )


def inside_word_matches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find likely false positives, where the winning keyword matched inside a longer word."""
    return cast_decimals_to_double(
        usage.find_inside_word_matches(Dataset(spark, data_dir).labelled)
    )


def rule_label_agreement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare rule-assigned categories with bank-provided labels."""
    dataset = Dataset(spark, data_dir)
    return cast_decimals_to_double(
        usage.compute_label_agreement(dataset.labelled, dataset.rulebook)
    )


def rulebook_accuracy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute precision and recall of the current and draft keyword rules against manual labels."""
    dataset = Dataset(spark, data_dir)
    labels = reviews.get_latest_labels(dataset.table("reviewed_labels"))
    rulebooks = {
        "keyword_rules": dataset.rulebook,
        "draft_rules": dataset.draft_rulebook,
    }
    return cast_decimals_to_double(
        reviews.evaluate_rulebooks(dataset.expenses, labels, rulebooks)
    )


def top_missed_merchants(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 100 merchants by unmatched spend."""
    return cast_decimals_to_double(
        suggestions.find_top_unmatched_merchants(Dataset(spark, data_dir).labelled)
    )


def suggest_keywords(spark: SparkSession, data_dir: str) -> DataFrame:
    """Suggest keyword rules from words that predict the manual labels of unmatched expenses."""
    dataset = Dataset(spark, data_dir)
    labels = reviews.get_latest_labels(dataset.table("reviewed_labels"))
    return suggestions.suggest_keywords(dataset.labelled, labels)


def frequent_missed_words(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the most frequent words in unmatched expenses."""
    return suggestions.find_frequent_words(Dataset(spark, data_dir).labelled)


def next_keywords_cover(spark: SparkSession, data_dir: str) -> DataFrame:
    """Greedily select 20 keywords, each covering the most remaining unmatched expenses."""
    return cast_decimals_to_double(
        suggestions.select_covering_keywords(Dataset(spark, data_dir).labelled)
    )


def review_sample(spark: SparkSession, data_dir: str, seed: int = 0) -> DataFrame:
    """Draw a reproducible random sample of up to 50 expenses per category for manual review."""
    categorized = Dataset(spark, data_dir).labelled.select(
        "row_id", "category", "description_clean", "signed_amount"
    )
    return cast_decimals_to_double(reviews.draw_review_sample(categorized, seed=seed))
