"""Sample expenses for manual review and evaluate rulebooks against the resulting labels."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import (
    array,
    col,
    count,
    count_if,
    explode,
    greatest,
    inline,
    lit,
    posexplode,
    row_number,
    struct,
    unix_micros,
    when,
    xxhash64,
)

from spendsift.functions.columns import max_by_weight, union_by_name
from spendsift.functions.money import share, total
from spendsift.operators.categorize import Rulebook
from spendsift.workspace import materialize


def draw_review_sample(
    categorized: DataFrame, per_category: int = 50, seed: int = 0
) -> DataFrame:
    """Draw a stratified sample of up to ``per_category`` expenses from each category.

    ``weight`` is the number of expenses each sampled row represents. Rows are ordered by a hash
    of the seed and ``row_id``, so the sample is independent of partitioning. Spark applies the
    rank limit in each task before the shuffle, so large categories do not cause skew.
    """
    categorized = materialize(categorized)
    sample_window = Window.partitionBy("category").orderBy(
        xxhash64(lit(seed), "row_id"), "row_id"
    )
    ranked = categorized.withColumn("_draw", row_number().over(sample_window))
    weight = greatest(count("*") / per_category, lit(1.0))
    weights = categorized.groupBy("category").agg(weight.alias("weight"))
    sample = ranked.filter(col("_draw") <= per_category).join(weights, "category")
    return sample.select(*categorized.columns, "weight")


def get_latest_labels(reviews: DataFrame) -> DataFrame:
    """Return the latest ``label`` per ``row_id``, ignoring skipped reviews (null category)."""
    completed_reviews = reviews.filter(col("category").isNotNull())
    return completed_reviews.groupBy("row_id").agg(
        max_by_weight("category", unix_micros("reviewed_at")).alias("label")
    )


def evaluate_rulebooks(
    expenses: DataFrame, labels: DataFrame, rulebooks: Mapping[str, Rulebook]
) -> DataFrame:
    """Compute per-category precision and recall of each rulebook's keywords against manual labels.

    Every rulebook gets a row for each category in any rulebook or label, so results are directly
    comparable. Expenses are joined to their labels once, and all rulebooks are matched in one pass.
    """
    reviewed = expenses.join(labels, "row_id").select("description", "spend", "label")
    for index, rulebook in enumerate(rulebooks.values()):
        reviewed = rulebook.keywords.with_winner(reviewed).withColumnRenamed(
            "winner", f"by{index}"
        )
    predictions = (
        struct(lit(name).alias("rulebook"), col(f"by{index}.category").alias("given"))
        for index, name in enumerate(rulebooks)
    )
    # Count each expense under both its manual label (side 0) and its predicted category (side 1).
    exploded = reviewed.select("label", "spend", inline(array(*predictions))).select(
        "*", posexplode(array("label", "given")).alias("side", "category")
    )
    categories = union_by_name(
        rulebook.keyword_rules.select("category") for rulebook in rulebooks.values()
    )
    rulebook_categories = categories.withColumn(
        "rulebook", explode(lit(list(rulebooks)))
    )

    is_prediction = col("side") == 1
    is_correct = col("given") == col("label")
    label_count = count_if(col("side") == 0)
    prediction_count = count_if(is_prediction)
    correct_count = count_if(is_prediction & is_correct)
    return (
        union_by_name([exploded.dropna(subset="category"), rulebook_categories])
        .groupBy("rulebook", "category")
        .agg(
            label_count.alias("reviewed"),
            prediction_count.alias("matched"),
            correct_count.alias("correct"),
            share(correct_count, prediction_count).alias("rule_precision"),
            share(correct_count, label_count).alias("rule_recall"),
            total(when(is_prediction & ~is_correct, col("spend"))).alias("wrong_spend"),
        )
    )
