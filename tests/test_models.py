"""Test the classifier on held-out rows, and check forecasts and segments against NumPy."""

from collections import Counter, defaultdict
from datetime import timedelta

import numpy as np
import pytest

from spendsift.models import classifier, queries
from spendsift.models.classifier import CategoryModel
from spendsift.models.segments import refine_centroids
from spendsift.storage import new_version
from spendsift.tuning.reviews import get_latest_labels
from tests.helpers import (
    NOON,
    assert_same_rows,
    read_csv_lines,
    numbered,
    read_table,
    run_sql_spec,
    table,
    collect_tuples,
    write_dataset,
)

AFTER_CUTOFF = queries.BACKTEST_CUTOFF


def write_reviewed_dataset(output_dir, examples):
    """Write a labeled dataset from (description, loaded_at, label) tuples."""
    rows = numbered(
        {"description": text, "loaded_at": loaded_at, "debit": "1"}
        for text, loaded_at, _ in examples
    )
    labels = [
        (row["row_id"], NOON, label) for row, (_, _, label) in zip(rows, examples)
    ]
    return write_dataset(output_dir, statement_rows=rows, reviewed_labels=labels)


def test_uses_latest_non_null_label(spark):
    later = NOON + timedelta(microseconds=1)
    reviews = [
        (1, NOON, "A"),
        (1, later, "C"),
        (1, later, "B"),
        (2, NOON, "Z"),
        (2, later, None),
    ]
    labels_df = get_latest_labels(
        table(spark, "reviewed_labels", [*reviews, *reviews, (3, NOON, None)])
    )
    assert_same_rows(labels_df, [(1, "B"), (2, "Z")])


def test_backtest_beats_baseline_on_holdout_rows(spark, small_data, tmp_path):
    results = queries.category_model_backtest(spark, small_data, tmp_path).collect()
    reviewed_ids = {
        r["row_id"] for r in read_table(small_data, "reviewed_labels") if r["category"]
    }
    rows = read_table(small_data, "statement_rows")
    holdout_ids = {row["row_id"] for row in rows if row["loaded_at"] >= AFTER_CUTOFF}
    assert sorted(row.row_id for row in results) == sorted(reviewed_ids & holdout_ids)

    *by_label, overall = read_csv_lines(tmp_path / "model_accuracy")
    label_counts = Counter(row.label for row in results)
    assert {line["label"]: int(line["tested"]) for line in by_label} == label_counts
    accuracy = np.mean([row.label == row.predicted_category for row in results])
    assert float(overall["accuracy"]) == pytest.approx(accuracy)
    assert accuracy > float(overall["baseline_accuracy"]) + 0.6


def test_holdout_rows_do_not_leak_into_training(spark, tmp_path):
    train = [("Oak Vet", NOON, "Pets"), ("Elm Gym", NOON, "Sport")]
    holdout = [
        ("OAK VET 12", AFTER_CUTOFF, "New"),
        ("elm gym", AFTER_CUTOFF, "Sport"),
        (None, AFTER_CUTOFF, "New"),
    ]
    backtest_df = queries.category_model_backtest(
        spark, write_reviewed_dataset(tmp_path, train + holdout * 3)
    )
    predictions = collect_tuples(
        backtest_df.orderBy("row_id"), "predicted_category", "correct"
    )
    assert predictions[:2] == [("Pets", False), ("Sport", True)]
    assert predictions[2][0] in ("Pets", "Sport")


@pytest.mark.parametrize("label", [None, "Only"])
def test_predictions_with_zero_or_one_label(spark, tmp_path, label):
    dataset_dir = write_reviewed_dataset(
        tmp_path, [(None, NOON, label), ("Elm Gym", AFTER_CUTOFF, None)]
    )
    predictions_df = queries.predict_missed_categories(spark, dataset_dir)
    assert (
        collect_tuples(predictions_df, "predicted_category", "confidence")
        == [(label, label and 1.0)] * 2
    )


def make_examples_df(spark, rows):
    schema = "description_clean string, existing_category string, label string"
    return spark.createDataFrame(rows, schema)


def test_rare_tokens_affect_predictions_when_model_size_is_capped(spark, monkeypatch):
    monkeypatch.setattr(classifier, "MAX_WEIGHTS", 200)
    common_text = " ".join(a + b for a in "ABCDEFGHIJKL" for b in "MNOPQRSTUVWX")
    rare_rows = [("Oakvet", None, "Pets"), ("Elmgym", None, "Sport")]
    model = CategoryModel.fit(
        make_examples_df(
            spark, rare_rows + [(common_text, None, row[2]) for row in rare_rows]
        )
    )
    predictions_df = model.predict(make_examples_df(spark, rare_rows))
    assert collect_tuples(predictions_df, "predicted_category") == [
        ("Pets",),
        ("Sport",),
    ]


def test_empty_model_replaces_saved_model(spark, tmp_path):
    df = make_examples_df(spark, [("Oak Vet", None, "Pets")])
    for train_df in (df, df.limit(0)):
        CategoryModel.fit(train_df).save(f"{tmp_path}/model")
    predictions_df = CategoryModel.load(f"{tmp_path}/model").predict(df)
    assert collect_tuples(predictions_df, "predicted_category") == [(None,)]


def test_save_preserves_existing_files_and_failed_save_keeps_previous_model(
    spark, tmp_path
):
    df = make_examples_df(spark, [("Oak Vet", None, "Pets")])
    model_dir = str(tmp_path)
    (tmp_path / "notes.txt").write_text("keep")
    with pytest.raises(FileNotFoundError):
        CategoryModel.load(model_dir)
    CategoryModel.fit(df).save(model_dir)
    with pytest.raises(OSError, match="disk full"), new_version(spark, model_dir):
        raise OSError("disk full")
    assert collect_tuples(
        CategoryModel.load(model_dir).predict(df), "predicted_category"
    ) == [("Pets",)]
    assert (tmp_path / "notes.txt").read_text() == "keep"


def test_backtest_without_training_rows(spark, tmp_path):
    backtest_df = queries.category_model_backtest(
        spark, write_reviewed_dataset(tmp_path, [("x", AFTER_CUTOFF, "A")])
    )
    assert collect_tuples(backtest_df) == [(1, "A", None, False)]


def test_scores_all_unmatched_rows_and_saved_model_reproduces_predictions(
    spark, data_dir, tmp_path
):
    predictions_df = queries.predict_missed_categories(spark, data_dir, tmp_path)
    unmatched_df = predictions_df.select(
        "row_id", "description_clean", "existing_category"
    )
    expected = [
        row
        for row in run_sql_spec(data_dir, "labelled")
        if row["matched_category"] is None
    ]
    assert_same_rows(
        unmatched_df, [tuple(map(row.get, unmatched_df.columns)) for row in expected]
    )
    assert_same_rows(
        CategoryModel.load(f"{tmp_path}/category_model").predict(unmatched_df),
        predictions_df,
    )

    predictions_by_input = defaultdict(set)
    for _, description, bank_label, category, confidence in collect_tuples(
        predictions_df
    ):
        assert category is not None and 0 < confidence <= 1
        predictions_by_input[description.upper(), bank_label].add(
            (category, confidence)
        )
    assert all(len(predictions) == 1 for predictions in predictions_by_input.values())


def test_forecast_matches_least_squares_fit(spark, data_dir):
    series = defaultdict(Counter)
    for row in run_sql_spec(data_dir, "spending"):
        if day := row["posted_date"]:
            series[row["source_dir"]][day.year * 12 + day.month - 1] += float(
                row["spend"]
            )
    actual = {
        row[0]: row[1:]
        for row in collect_tuples(queries.forecast_monthly_spend(spark, data_dir))
    }
    assert actual.keys() == {
        account for account, s in series.items() if max(s) - min(s) >= 5
    }
    for account, (months, mean, slope, next_month, forecast) in actual.items():
        first, last = min(series[account]), max(series[account])
        values = [series[account][month] for month in range(first, last + 1)]
        coefficients = np.polyfit(range(len(values)), values, 1)
        assert (months, next_month) == (
            len(values),
            f"{(last + 1) // 12}-{(last + 1) % 12 + 1:02}",
        )
        expected = (
            np.mean(values),
            coefficients[0],
            max(0, np.polyval(coefficients, months)),
        )
        assert (mean, slope, forecast) == pytest.approx(expected, abs=1e-6)


def test_segments_are_converged_kmeans_clusters(spark, data_dir, tmp_path):
    groups = sorted(
        {rule["category_group"] for rule in read_table(data_dir, "group_rules")}
    )
    spend_by_account = defaultdict(lambda: np.zeros(len(groups) + 1))
    for row in run_sql_spec(data_dir, "labelled"):
        group = row["category_group"]
        group_index = groups.index(group) if group in groups else -1
        spend_by_account[row["source_dir"]][group_index] += float(row["spend"])

    accounts = queries.spending_segments(spark, data_dir, tmp_path).collect()
    assert sorted(row.source_dir for row in accounts) == sorted(spend_by_account)
    totals = np.array([spend_by_account[row.source_dir] for row in accounts])
    profiles = totals / totals.sum(axis=1, keepdims=True)
    segments = np.array([row.segment for row in accounts])
    assert set(segments) == set(range(5))
    centroids = np.array(
        [profiles[segments == segment].mean(axis=0) for segment in range(5)]
    )
    distances = np.linalg.norm(profiles[:, None] - centroids[None], axis=2)
    assert [row.spend for row in accounts] == pytest.approx(totals.sum(axis=1))
    assert [row.distance for row in accounts] == pytest.approx(
        segments.choose(distances.T)
    )
    assert (distances.argmin(axis=1) == segments).sum() >= int(0.95 * len(accounts))

    profile_rows = read_csv_lines(tmp_path / "segment_profiles")
    assert {
        int(row["segment"]): int(row["accounts"]) for row in profile_rows
    } == Counter(segments)
    shares = [float(row["mean_share"]) for row in profile_rows]
    assert sorted(shares) == pytest.approx(sorted(centroids.flat))


def test_refine_centroids_converges_from_poor_initialization_with_empty_clusters(spark):
    values = np.linspace(0, 1, 40)[:, None] ** 3
    points_df = spark.createDataFrame(
        zip(values.tolist(), [1] * 40), ["profile", "accounts"]
    )
    segments = np.abs(
        values - np.ravel(refine_centroids(points_df, [[0.0], [7.0], [9.0]], 5))
    ).argmin(axis=1)
    assert set(segments) == set(range(5))
    centroids = [values[segments == segment].mean() for segment in range(5)]
    assert (np.abs(values - centroids).argmin(axis=1) == segments).sum() >= 38


def test_segment_count_is_capped_by_distinct_profiles(spark, tmp_path, empty_data):
    spending = {"a": ("0.1", "0.2"), "b": ("1", "2"), "c": ("5", "1")}
    rows = numbered(
        {"source_dir": account, "description": merchant, "debit": debit}
        for account, debits in spending.items()
        for merchant, debit in zip(("HOTEL", "COFFEE"), debits)
    )
    accounts_df = queries.spending_segments(
        spark, write_dataset(tmp_path, statement_rows=rows)
    )
    segment_by_account = dict(collect_tuples(accounts_df, "source_dir", "segment"))
    assert segment_by_account["a"] == segment_by_account["b"] != segment_by_account["c"]
    assert queries.spending_segments(spark, empty_data).count() == 0
