"""Test that large reports preserve row order with minimal shuffling, using synthetic statements."""

import random

import pytest

from spendsift.operators import ordering
from spendsift.plans import reporting
from spendsift.sinks.csv_reports import Report
from spendsift.workspace import pin
from tests.helpers import (
    assert_same_rows,
    read_csv_lines,
    resolve_latest_version,
    get_physical_plan,
    rulebook,
    statement_rows,
)

# One large group, two whose slugs map to the same partition directory, and one small group.
LABELS = ["Large"] * 12 + ["A B", "A/B"] * 4 + ["Small"]


@pytest.mark.usefixtures("like_a_cluster")
@pytest.mark.parametrize("keyword_bytes", [2**20, 0])
def test_expenses_are_written_in_source_order_without_extra_shuffle(
    spark, tmp_path, monkeypatch, keyword_bytes
):
    saved_dfs, original_save = {}, Report._save

    def capture_and_save(report, df, path):
        saved_dfs[path.rsplit("/", 1)[1]] = df
        original_save(report, df, path)

    monkeypatch.setattr(Report, "_save", capture_and_save)
    monkeypatch.setattr(
        "spendsift.operators.keywords.MAX_BROADCAST_BYTES", keyword_bytes
    )
    monkeypatch.setattr(
        "spendsift.reports.summaries.MIN_LINES_IN_PLACE", 500, raising=False
    )
    rng = random.Random(4)
    rows = [
        {
            "source_file": name,
            "source_row": row_number,
            "description": f"{rng.choice(['ROASTERY', 'ZZ'])} {name} {row_number}",
            "category": rng.choice(LABELS),
            "debit": "1",
        }
        for name, row_count in (("a.csv", 300), ("b.csv", 4_500), ("c.csv", 300))
        for row_number in range(1, row_count + 1)
    ]
    unordered_df = statement_rows(spark, rng.sample(rows, len(rows)))
    reporting.report_rows(unordered_df, str(tmp_path), rulebook(spark))

    def get_descriptions(records):
        return [record["description"] for record in records]

    for name, keyword in (("rule_matches", "ROASTERY"), ("rule_misses", "ZZ")):
        report_rows = read_csv_lines(tmp_path / name)
        actual = [(int(row["row_index"]), row["description"]) for row in report_rows]
        assert actual == [
            (n, text)
            for n, text in enumerate(get_descriptions(rows))
            if keyword in text
        ]
        assert "Exchange" not in get_physical_plan(saved_dfs[name])
    unmatched_rows = [row for row in rows if "ZZ" in row["description"]]
    for slug, groups in {
        "Large": ["Large"],
        "A_B": ["A B", "A/B"],
        "Small": ["Small"],
    }.items():
        expected_tables = (
            get_descriptions(row for row in unmatched_rows if row["category"] == g)
            for g in groups
        )
        report_rows = read_csv_lines(
            resolve_latest_version(tmp_path / reporting.DETAILS_REPORT)
            / f"group_slug={slug}"
        )
        assert get_descriptions(report_rows) == [
            t for table in expected_tables for t in (*table, "__GROUP_TOTAL__")
        ]


@pytest.mark.usefixtures("like_a_cluster")
def test_presorted_rows_are_numbered_without_shuffle(
    spark, tmp_path, settings, monkeypatch
):
    settings({"spark.sql.files.maxRecordsPerFile": "11"})
    report_df = spark.range(300).selectExpr(
        "id", "string(id % 2) AS group_slug", "id % 6 AS group"
    )
    report = Report(report_df, ["id"], ["group_slug", "group"])
    report.write(str(tmp_path))

    def assert_no_shuffle_and_pin(df):
        assert "Exchange" not in get_physical_plan(df)
        return pin(df)

    monkeypatch.setattr(ordering, "pin", assert_no_shuffle_and_pin)
    numbered_df = ordering.number_presorted_rows(
        report.read_back(str(tmp_path)), ["group"]
    )
    assert_same_rows(
        numbered_df.select("id", "line_no"), [(n, n // 6 + 1) for n in range(300)]
    )
