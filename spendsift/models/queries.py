"""Query entry points that run the models on a dataset directory.

Queries that also write files accept an ``output_dir``, which defaults to a scratch directory.
"""

from __future__ import annotations

from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession

from spendsift.dataset import Dataset
from spendsift.functions.money import cast_decimals_to_double
from spendsift.models import classifier, forecast, segments
from spendsift.operators.categorize import misses
from spendsift.operators.expenses import filter_valid_dates
from spendsift.sinks.csv_reports import Report
from spendsift.workspace import materialize, create_scratch_dir

BACKTEST_CUTOFF = datetime(2024, 9, 1, tzinfo=UTC)


def category_model_backtest(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    cutoff: datetime = BACKTEST_CUTOFF,
) -> DataFrame:
    """Backtest the classifier with a train/test split at ``cutoff`` and write its accuracy."""
    predictions = materialize(
        classifier.backtest(_load_examples(Dataset(spark, data_dir)), cutoff)
    )
    report_dir = output_dir or create_scratch_dir(spark, "backtest")
    classifier.accuracy_report(predictions).write(f"{report_dir}/model_accuracy")
    return predictions.drop("baseline_correct")


def predict_missed_categories(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Train and save a model, then predict categories for expenses that match no keyword rule."""
    dataset = Dataset(spark, data_dir)
    model = classifier.CategoryModel.fit(_load_examples(dataset))
    model.save(f"{output_dir or create_scratch_dir(spark, 'model')}/category_model")
    unmatched = misses(dataset.labelled).select(
        "row_id", "description_clean", "existing_category"
    )
    return model.predict(unmatched)


def forecast_monthly_spend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each account's spending trend and its forecast for the next month."""
    return forecast.forecast_next_month(
        filter_valid_dates(Dataset(spark, data_dir).expenses)
    )


def spending_segments(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Assign each account to one of five segments, and write the segment sizes and profiles."""
    dataset = Dataset(spark, data_dir)
    segmentation = segments.segment_accounts(
        dataset.labelled, dataset.rulebook.group_names
    )
    report_dir = output_dir or create_scratch_dir(spark, "segments")
    Report(segmentation.segments, ["segment", "category_group"]).write(
        f"{report_dir}/segment_profiles"
    )
    return cast_decimals_to_double(segmentation.accounts)


def _load_examples(dataset: Dataset) -> DataFrame:
    return classifier.build_labelled_examples(
        dataset.rows, dataset.table("reviewed_labels")
    )
