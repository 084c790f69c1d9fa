"""Diagnostics for existing rules: usage, shadowed keywords, conflicts and likely false positives."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_except,
    array_remove,
    col,
    concat_ws,
    count,
    count_if,
    explode,
    get,
    left,
    length,
    posexplode,
    position,
    regexp_extract,
    reverse,
    substr,
    upper,
    when,
)

from spendsift.functions.money import share, total
from spendsift.operators.categorize import Rulebook, filter_matched
from spendsift.operators.keywords import RULE_COLUMNS, KeywordMatcher
from spendsift.operators.skew import salted_join
from spendsift.workspace import materialize


def compute_rule_usage(expenses: DataFrame, matcher: KeywordMatcher) -> DataFrame:
    """Count the matches (``hits``) and top-priority matches (``wins``) of each rule, even if unused.

    ``won_spend`` is the total spend of the rule's top-priority matches.
    """
    matches = matcher.with_hits(expenses).select(
        "spend", posexplode("hits").alias("rank", "rule")
    )
    is_top_match = col("rank") == 0
    rule_stats = matches.groupBy(
        *(col("rule")[name].alias(name) for name in RULE_COLUMNS)
    ).agg(
        count("*").alias("hits"),
        count_if(is_top_match).alias("wins"),
        total(when(is_top_match, col("spend"))).alias("won_spend"),
    )
    return matcher.rules.join(rule_stats, list(RULE_COLUMNS), "left").fillna(0)


def find_shadowed_rules(expenses: DataFrame, matcher: KeywordMatcher) -> DataFrame:
    """Find rules that never apply because their keyword contains one with a lower ``priority`` value.

    The rulebook is matched against its own keywords, which avoids comparing rules pairwise.
    """
    top_match = col("winner")
    shadowed = (
        matcher.with_winner(matcher.rules, text="keyword")
        .filter(top_match["priority"] < col("priority"))
        .select(
            *RULE_COLUMNS,
            *(top_match[name].alias(f"by_{name}") for name in RULE_COLUMNS),
        )
    )
    match_counts = compute_rule_usage(expenses, matcher).select(
        *RULE_COLUMNS, col("hits").alias("expenses_lost")
    )
    return shadowed.join(match_counts, list(RULE_COLUMNS))


def rule_conflicts(expenses: DataFrame, matcher: KeywordMatcher) -> DataFrame:
    """Aggregate expenses by their winning category and each other category that also matched."""
    categories = col("hits")["category"]
    losing_categories = array_except(categories, F.slice(categories, 1, 1))
    return (
        matcher.with_hits(expenses)
        .withColumn("losing_category", explode(losing_categories))
        .groupBy(get(categories, 0).alias("matched_category"), "losing_category")
        .agg(*_count_and_spend_aggs(), F.min("description_clean").alias("example"))
    )


def find_inside_word_matches(categorized: DataFrame) -> DataFrame:
    """Find winning keywords that matched inside a longer word, such as ``INN`` in ``DINNER``."""
    text = col("text")
    keyword = col("matched_keyword")
    start = col("start")

    def extract_leading_letters(column: Column) -> Column:
        return regexp_extract(column, r"\A\p{L}*+", 0)

    prefix = reverse(extract_leading_letters(reverse(left(text, start - 1))))
    suffix = extract_leading_letters(substr(text, start + length(keyword)))
    surrounding_word = concat_ws(
        "",
        when(keyword.rlike(r"\A\p{L}"), prefix),
        keyword,
        when(keyword.rlike(r"\p{L}\z"), suffix),
    )
    return (
        filter_matched(categorized)
        .withColumn("text", upper("description"))
        .withColumn("start", position(keyword, text))
        .withColumn(
            "surrounding_word", explode(array_remove(array(surrounding_word), keyword))
        )
        .groupBy("matched_category", "matched_keyword", "surrounding_word")
        .agg(*_count_and_spend_aggs())
    )


def compute_label_agreement(categorized: DataFrame, rulebook: Rulebook) -> DataFrame:
    """Cross-tabulate rule categories and bank labels, flagging pairs in the same category group."""
    pair_counts = materialize(
        filter_matched(categorized)
        .groupBy("matched_category", "existing_category")
        .agg(*_count_and_spend_aggs())
    ).filter(col("existing_category").isNotNull())
    category_totals = pair_counts.groupBy("matched_category").agg(
        F.sum("expenses").alias("in_category")
    )
    with_totals = salted_join(
        pair_counts, category_totals, ["matched_category"], ["existing_category"]
    )
    with_rule_group = rulebook.with_group(with_totals, "matched_category", "rule_group")
    return rulebook.with_group(
        with_rule_group, "existing_category", "label_group"
    ).select(
        "matched_category",
        "existing_category",
        "rule_group",
        "label_group",
        (col("rule_group") == col("label_group")).alias("same_group"),
        "expenses",
        "spend",
        share("expenses", "in_category").alias("share"),
    )


def _count_and_spend_aggs() -> list[Column]:
    return [count("*").alias("expenses"), F.sum("spend").alias("spend")]
