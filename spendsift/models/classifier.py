"""Train and evaluate a category classifier on manually labelled rows."""

from __future__ import annotations

from datetime import datetime

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import NaiveBayes
from pyspark.ml.feature import HashingTF, StringIndexer
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    approx_count_distinct,
    array,
    array_max,
    avg,
    coalesce,
    col,
    concat,
    concat_ws,
    count,
    explode,
    grouping,
    lit,
    split,
    upper,
)

from spendsift.functions.columns import max_by_weight, text_array
from spendsift.functions.text import merchant_name
from spendsift.operators.cleaning import clean_text
from spendsift.sinks.csv_reports import Report
from spendsift.storage import new_version, get_latest_version_path
from spendsift.tuning.reviews import get_latest_labels
from spendsift.workspace import materialize

# The model stores one weight per (label, feature) pair. Tokens are hashed into a feature space
# several times the vocabulary size, capped so that the model stays within this many weights.
MAX_WEIGHTS = 2**23
_FEATURES_PER_TOKEN = 8
_SMOOTHING = 0.2 / _FEATURES_PER_TOKEN


class CategoryModel:
    """Case-insensitive Naive Bayes classifier over description tokens and the bank's label.

    Training runs a fixed number of aggregations, and scoring requires no shuffle.
    """

    def __init__(self, pipeline: PipelineModel):
        self._pipeline = pipeline

    @classmethod
    def fit(cls, examples: DataFrame) -> CategoryModel:
        """Train on cleaned rows with a ``label``. With no examples, the model predicts null."""
        label_tokens = examples.select("label", explode(_tokens()).alias("token"))
        num_labels, num_tokens = label_tokens.agg(
            *map(approx_count_distinct, label_tokens.columns)
        ).first()
        if not num_labels:
            return cls(PipelineModel([]))
        num_features = max(
            1,
            min(_FEATURES_PER_TOKEN * max(num_tokens, 128), MAX_WEIGHTS // num_labels),
        )
        stages = [
            StringIndexer(inputCol="label", outputCol="_class"),
            HashingTF(
                inputCol="_tokens", outputCol="_features", numFeatures=num_features
            ),
            NaiveBayes(
                featuresCol="_features", labelCol="_class", smoothing=_SMOOTHING
            ),
        ]
        return cls(
            Pipeline(stages=stages).fit(examples.withColumn("_tokens", _tokens()))
        )

    @classmethod
    def load(cls, path: str) -> CategoryModel:
        """Load the latest fully written model version from ``path``."""
        return cls(
            PipelineModel.load(get_latest_version_path(SparkSession.active(), path))
        )

    def save(self, path: str) -> None:
        """Save the model, even if empty, as a new version under ``path``."""
        with new_version(SparkSession.active(), path) as version_dir:
            self._pipeline.save(version_dir)

    def predict(self, rows: DataFrame) -> DataFrame:
        """Add ``predicted_category`` and its probability, ``confidence``, to cleaned rows."""
        if not self._pipeline.stages:
            scored = rows
            category = lit(None)
            confidence = lit(None)
        else:
            indexer, vectorizer, classifier = self._pipeline.stages
            tokenized = rows.withColumn("_tokens", _tokens())
            scored = classifier.transform(vectorizer.transform(tokenized))
            category = text_array(indexer.labels)[col("prediction").cast("int")]
            confidence = array_max(vector_to_array(col("probability")))
        return scored.select(
            *rows.columns,
            category.cast("string").alias("predicted_category"),
            confidence.cast("double").alias("confidence"),
        )


def build_labelled_examples(rows: DataFrame, reviews: DataFrame) -> DataFrame:
    """Join raw rows to their latest reviewed ``label``, then clean and materialize them."""
    examples = clean_text(rows.join(get_latest_labels(reviews), "row_id"))
    return materialize(
        examples.select(
            "row_id", "loaded_at", "description_clean", "existing_category", "label"
        )
    )


def backtest(examples: DataFrame, cutoff: datetime) -> DataFrame:
    """Train on the examples loaded before ``cutoff`` and score the rest.

    ``baseline_correct`` is true where the label equals the majority class of the training set.
    """
    is_train = col("loaded_at") < lit(cutoff)
    train_df = examples.filter(is_train)
    majority_label = (
        train_df.groupBy("label").count().agg(max_by_weight("label", "count")).scalar()
    )
    label = col("label")
    return (
        CategoryModel.fit(train_df)
        .predict(examples.filter(~is_train))
        .select(
            "row_id",
            "label",
            "predicted_category",
            label.eqNullSafe(col("predicted_category")).alias("correct"),
            label.eqNullSafe(majority_label).alias("baseline_correct"),
        )
    )


def accuracy_report(predictions: DataFrame) -> Report:
    """Report model and baseline accuracy for a ``backtest``, per label and then overall."""
    metrics = predictions.rollup("label").agg(
        (grouping("label") == 1).alias("is_total"),
        count("*").alias("tested"),
        avg(col("correct").cast("int")).alias("accuracy"),
        avg(col("baseline_correct").cast("int")).alias("baseline_accuracy"),
    )
    return Report(metrics, ["is_total", "label"])


def _tokens() -> Column:
    """Tokenize the merchant name and append one token for the bank's label, even if missing."""
    words = split(coalesce(merchant_name("description_clean"), lit("")), " ")
    return concat(words, array(concat_ws("", lit("bank:"), upper("existing_category"))))
