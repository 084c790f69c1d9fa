"""Label expenses with a category and a broader category group."""

from __future__ import annotations

from collections.abc import Sequence
from functools import cached_property
from itertools import groupby, islice

from pyspark.sql import Column, DataFrame, Row
from pyspark.sql.functions import coalesce, col, lit, when

from spendsift.operators.keywords import KeywordMatcher
from spendsift.operators.skew import salted_join
from spendsift.workspace import materialize

UNCATEGORIZED = "Uncategorized"
LABEL_COLUMNS = ("matched_category", "matched_keyword", "category", "category_group")

# Maximum number of group patterns compiled into a single expression.
GROUP_RULES_PER_PASS = 1_000


class Rulebook:
    """Keyword rules that assign a category, and group rules that map it to a broader group.

    ``keyword_rules`` has ``priority``, ``category`` and ``keyword``. ``group_rules`` has
    ``rule_position``, ``label_pattern`` and ``category_group``; if omitted, every category is
    its own group.
    """

    def __init__(self, keyword_rules: DataFrame, group_rules: DataFrame | None = None):
        self.keyword_rules = keyword_rules
        self.group_rules = group_rules
        self.keywords = KeywordMatcher(keyword_rules)

    def categorize(self, expenses: DataFrame) -> DataFrame:
        """Add the ``LABEL_COLUMNS`` to rows that have ``description`` and ``existing_category``.

        The category comes from the best matching rule, falling back to the bank's label and then
        to ``Uncategorized``.
        """
        best_match = col("winner")
        labelled = self.keywords.with_winner(expenses).withColumns(
            {
                "matched_category": best_match["category"],
                "matched_keyword": best_match["keyword"],
                "category": coalesce(
                    best_match["category"], "existing_category", lit(UNCATEGORIZED)
                ),
            }
        )
        return self.with_group(labelled.drop("winner"), "category", "category_group")

    def with_group(self, rows: DataFrame, label_col: str, name: str) -> DataFrame:
        """Add column ``name`` with the group of the first pattern matching the full trimmed label.

        Matching is case-insensitive, and an unmatched label is its own group. Rules that fit in one
        expression require no shuffle. Larger rule sets are applied to the distinct labels in
        batches and joined back.
        """
        if len(first_rules := self._first_group_rules) <= GROUP_RULES_PER_PASS:
            return rows.withColumn(
                name, coalesce(*_group_match_columns(first_rules, label_col), label_col)
            )
        rows = materialize(rows.drop(name))
        label_groups = (
            rows.select(label_col).distinct().withColumn(name, lit(None).cast("string"))
        )
        rule_iter = self.group_rules.orderBy("rule_position").toLocalIterator()
        while batch := list(islice(rule_iter, GROUP_RULES_PER_PASS)):
            label_groups = materialize(
                label_groups.withColumn(
                    name, coalesce(name, *_group_match_columns(batch, label_col))
                )
            )
        joined = salted_join(rows, label_groups, [label_col], rows.columns, "left")
        return joined.select(*rows.columns, coalesce(name, label_col).alias(name))

    @property
    def keeps_order(self) -> bool:
        """Whether ``categorize`` preserves row order. Very large rulebooks need a join and don't."""
        return (
            self.keywords.is_broadcast
            and len(self._first_group_rules) <= GROUP_RULES_PER_PASS
        )

    @property
    def group_names(self) -> list[str]:
        """The sorted, distinct group names defined by the group rules."""
        if self.group_rules is None:
            return []
        names = self.group_rules.select("category_group").distinct()
        return sorted(name for (name,) in names.collect())

    @cached_property
    def _first_group_rules(self) -> list[Row]:
        if self.group_rules is None:
            return []
        return self.group_rules.orderBy("rule_position").take(GROUP_RULES_PER_PASS + 1)


def filter_matched(labelled: DataFrame) -> DataFrame:
    """Return the expenses that match a keyword rule."""
    return labelled.filter(col("matched_category").isNotNull())


def misses(labelled: DataFrame) -> DataFrame:
    """Return the expenses that match no keyword rule, even if the bank's label categorized them."""
    return labelled.filter(col("matched_category").isNull())


def filter_by_group(labelled: DataFrame, group: str) -> DataFrame:
    """Return the expenses whose ``category_group`` is exactly ``group``."""
    return labelled.filter(col("category_group") == group)


def _group_match_columns(ordered_rules: Sequence[Row], label_col: str) -> list[Column]:
    """Build one column per run of consecutive same-group rules: the group on a match, else null."""
    match_columns = []
    for group, rules in groupby(ordered_rules, lambda rule: rule.category_group):
        patterns = "|".join(f"(?:{rule.label_pattern})" for rule in rules)
        full_match_regex = (
            rf"(?iU)\A\s*+(?:(?:{patterns})(?<!\s)\s*+|\z(?:{patterns}))\z"
        )
        match_columns.append(when(col(label_col).rlike(full_match_regex), group))
    return match_columns
