"""End-to-end tests of the report jobs, using synthetic statements with hand-computed totals."""

import json

import pytest
from pyspark.errors import AnalysisException

from spendsift import cli
from spendsift.dataset import Dataset
from spendsift.operators import ordering
from spendsift.plans import reporting
from spendsift.plans.folder_reports import read_folder_reports, write_folder_reports
from spendsift.quality import queries as quality
from spendsift.quality.validation import quarantine_invalid_rows
from spendsift.reports import queries
from spendsift.sinks.csv_reports import Report, write_wide_table
from spendsift.sources.archives import TableArchive
from tests.helpers import (
    KEYWORD_RULES,
    assert_same_rows,
    read_csv_lines,
    resolve_latest_version,
    make_file_table,
    rulebook,
    run_sql_spec,
    statement_rows,
    collect_tuples,
    write_files,
)

STATEMENTS = {
    "checking.csv": b"""Transaction Date,Posted Date,Description,Category,Debit,Credit
01/04/2024,01/05/2024,ROASTERY  #12,Dining,4.50,
01/09/2024,01/10/2024,ROASTERY #12,Dining,5.25,
01/14/2024,01/15/2024,WHOLE FOODS MKT,Grocery,"$1,020.10",
01/20/2024,01/21/2024,PAYROLL,Income,,2000.00
01/31/2024,02/01/2024,CORNER DRUG,Pharmacy,12.00,
02/02/2024,02/03/2024,ZZ VENDOR,,7.00,
02/05/2024,02/06/2024,HOTEL REVERSAL,,(30.00),
""",
    "cards/negative.csv": b"""Posted Date;Description;Type;Amount
01/07/2024;RIDE EATS 88;Sale;-20.00
02/08/2024;RIDE TRIP;Sale;(15.50)
02/09/2024;LOCAL FLORIST;Sale;-9.00
02/10/2024;PAYMENT RECEIVED;Payment;100.00
""",
    "cards/positive.csv": b"""Posted Date|Description|Amount
01/11/2024|ESPRESSO BAR|$3.00
02/12/2024|GRAND HOTEL|$200.00
""",
}
EXPECTED_SUMMARY = [
    ("Household", "Coffee", "ROASTERY #12", 2, -9.75),
    ("Household", "Dining", "RIDE EATS 88", 1, -20),
    ("Household", "Dining", "WHOLE FOODS MKT", 1, -1020.1),
    ("Other_Services", "Pharmacy", "CORNER DRUG", 1, -12),
    ("Sale", "Sale", "LOCAL FLORIST", 1, -9),
    ("Transit", "Transit", "RIDE TRIP", 1, -15.5),
    ("Trips", "Gas/Automotive", "ESPRESSO BAR", 1, -3),
    ("Trips", "Lodging", "GRAND HOTEL", 1, -200),
    ("Uncategorized", "Uncategorized", "ZZ VENDOR", 1, -7),
    ("__ALL__", "__ALL__", "__TOTAL__", 10, -1296.35),
]
CATEGORIZED_CSV = b"""CategoryGroup,Category,_description_clean,_signed_amount,posted_date,my.note
Food,Cafes,TEA,-2,2024-01-05,first
Food,Cafes,TEA,-3,soon,second
,Fees,FEE,-1,2024-02-01,third
"""


def columns(report_dir, *names):
    def parse_value(name, cell):
        return (
            float(cell)
            if name in ("count", "rows") or name.endswith("amount")
            else cell
        )

    return [
        tuple(parse_value(name, row[name]) for name in names)
        for row in read_csv_lines(report_dir)
    ]


def status(output_dir):
    return json.loads((output_dir / reporting.STATUS_FILE).read_text())


def snapshot_files(directory):
    return {path: path.read_bytes() for path in directory.rglob("*") if path.is_file()}


def test_main_job_writes_every_report_in_order(spark, tmp_path, settings):
    settings({"spark.sql.pivotMaxValues": "2"})
    input_dir = tmp_path / "inbox"
    output_dir = tmp_path / "out [2024]"
    write_files(input_dir, {**STATEMENTS, "empty.csv": b""})
    before = snapshot_files(input_dir)
    reporting.report_statements(
        spark, [input_dir, input_dir / "checking.csv"], str(output_dir), rulebook(spark)
    )

    assert snapshot_files(input_dir) == before
    assert status(output_dir)["status"] == "succeeded"
    summary_columns = "category_group category description count total_amount".split()
    assert (
        columns(output_dir / "merchant_summary", *summary_columns) == EXPECTED_SUMMARY
    )
    assert columns(
        output_dir / "monthly_group_totals", "month", "category_group", "total_amount"
    ) == [
        ("2024-01", "Household", -1049.85),
        ("2024-01", "Trips", -3),
        ("2024-02", "Trips", -200),
        ("2024-02", "Transit", -15.5),
        ("2024-02", "Other_Services", -12),
        ("2024-02", "Sale", -9),
        ("2024-02", "Uncategorized", -7),
    ]
    assert columns(output_dir / "monthly_group_matrix", "month", "Transit") == [
        ("2024-01", "0.0000"),
        ("2024-02", "15.5000"),
    ]
    assert columns(
        output_dir / "source_totals", "source_file", "rows", "total_amount"
    ) == [
        ("checking.csv", 5, -1048.85),
        ("negative.csv", 3, -44.5),
        ("positive.csv", 2, -203),
    ]
    details_dir = (
        resolve_latest_version(output_dir / "group_detail_tables") / "group_slug=Trips"
    )
    assert columns(details_dir, "posted_date", "description", "signed_amount") == [
        ("2024-01-11", "ESPRESSO BAR", -3),
        ("2024-02-12", "GRAND HOTEL", -200),
        ("", "__GROUP_TOTAL__", -203),
    ]
    assert "credit" not in read_csv_lines(details_dir)[0]
    household_dir = (
        resolve_latest_version(output_dir / "group_category_summaries")
        / "group_slug=Household"
    )
    assert columns(household_dir, "category", "count") == [
        ("Coffee", 2),
        ("Dining", 2),
        ("__GROUP_SUBTOTAL__", 4),
    ]
    assert columns(output_dir / "rule_misses", "row_index") == [("3",), ("4",), ("7",)]
    assert len(read_csv_lines(output_dir / "rule_matches")) == 7
    assert columns(output_dir / "rule_summary", "rule_hits", "rule_coverage_pct") == [
        (hits, "70.0") for hits in "202101010"
    ]
    assert columns(output_dir / "load_report", "status") == [("loaded",)] * 3 + [
        ("empty",)
    ]


def test_rerun_replaces_reports_without_ingesting_them(spark, tmp_path, settings):
    settings({"spark.sql.sources.partitionOverwriteMode": "dynamic"})
    write_files(tmp_path, {**STATEMENTS, "notes.txt": b"mine"})
    for group_rules in ([(1, "lodging", "Before")], [(1, "lodging", "After")]):
        rules = rulebook(spark, group_rules=group_rules)
        reports = reporting.report_statements(spark, [tmp_path], str(tmp_path), rules)
        assert reports["load_report"].count() == 3
    assert (
        columns(tmp_path / "merchant_summary", "count", "total_amount")[-1]
        == EXPECTED_SUMMARY[-1][3:]
    )
    partitions = {
        path.name
        for path in resolve_latest_version(tmp_path / "group_detail_tables").iterdir()
    }
    assert "group_slug=After" in partitions and "group_slug=Before" not in partitions
    assert (tmp_path / "notes.txt").read_bytes() == b"mine"


def test_report_write_preserves_existing_files(spark, tmp_path):
    report_dir = tmp_path / "folder_summaries"
    write_files(report_dir, {"notes.txt": b"mine"})
    df = statement_rows(spark, [{"source_dir": "a"}])
    for write in (
        lambda: Report(spark.range(2), ["id"]).write(str(report_dir)),
        lambda: write_wide_table(spark.range(2), str(report_dir)),
        lambda: write_folder_reports(df, rulebook(spark), str(tmp_path)),
    ):
        before = snapshot_files(report_dir)
        write()
        assert before.items() < snapshot_files(report_dir).items()


def test_failed_write_keeps_previous_report_version(spark, tmp_path):
    first = Report(spark.range(2), ["id"])
    second = Report(spark.range(5, 6), ["id"])
    first.write(str(tmp_path))
    failing_df = spark.range(1).selectExpr(
        "id", "string(raise_error('disk full')) AS note"
    )
    with pytest.raises(Exception, match="disk full"):
        Report(failing_df, ["id"]).write(str(tmp_path))
    assert_same_rows(first.read_back(str(tmp_path)), [(0,), (1,)])
    second.write(str(tmp_path))
    assert_same_rows(second.read_back(str(tmp_path)), [(5,)])


def test_unrelated_directory_with_report_name_is_not_overwritten(spark, tmp_path):
    write_files(tmp_path / "source_totals", STATEMENTS)
    before = snapshot_files(tmp_path)
    with pytest.raises(FileExistsError, match="source_totals"):
        reporting.report_statements(spark, [tmp_path], str(tmp_path))
    assert snapshot_files(tmp_path) == before


@pytest.mark.parametrize(
    ("files", "error"),
    [({"a.txt": b"x"}, FileNotFoundError), ({"a.csv": b"Sum\n1"}, ValueError)],
)
def test_run_without_usable_files_raises_and_records_failed_status(
    spark, tmp_path, files, error
):
    write_files(tmp_path / "inbox", files)
    with pytest.raises(error):
        reporting.report_statements(spark, [tmp_path / "inbox"], str(tmp_path / "out"))
    run_status = status(tmp_path / "out")
    assert (run_status["status"], run_status["error"]) == ("failed", error.__name__)


def test_description_is_the_only_required_transaction_column(spark, tmp_path):
    df = statement_rows(spark, [{"description": "WAGES", "credit": "5"}])
    with pytest.raises(ValueError, match="description"):
        reporting.report_rows(df.drop("description"), str(tmp_path), rulebook(spark))
    minimal_df = df.select(
        "source_dir", "source_file", "source_row", "description", "credit"
    )
    reports = reporting.report_rows(minimal_df, str(tmp_path), rulebook(spark))
    assert collect_tuples(reports["merchant_summary"], "description", "count") == [
        ("__TOTAL__", 0)
    ]
    assert status(tmp_path)["status"] == "succeeded"


def test_csv_round_trip_preserves_text(spark, tmp_path):
    texts = [
        None,
        "",
        " ",
        "AA ",
        '"',
        '""',
        "a,b",
        "a\nb",
        "a\r\nb\r",
        "\\",
        'a\\"',
        "#x",
        "é🛒",
    ]
    texts += ["\x00", "a\x00b", "﻿x", " ", "NULL", "text", "x" * 100_000]
    df = spark.createDataFrame(
        [(t, n) for n, t in enumerate(texts)], "text string, number int"
    )
    report = Report(df, ["number"])
    report.write(str(tmp_path))
    assert_same_rows(report.read_back(str(tmp_path)), df)
    assert [row["text"] for row in read_csv_lines(tmp_path)] == [
        text or "" for text in texts
    ]


@pytest.mark.usefixtures("like_a_cluster")
@pytest.mark.parametrize(
    ("name", "broadcast_bytes"),
    [
        ("group_detail_tables", 2**20),
        ("group_detail_tables", 0),
        ("group_category_summaries", 0),
    ],
)
def test_group_files_match_returned_rows_in_order(
    spark, odd_data, tmp_path, monkeypatch, name, broadcast_bytes
):
    monkeypatch.setattr(ordering, "MAX_BROADCAST_BYTES", broadcast_bytes)
    report_df = getattr(queries, name)(spark, odd_data, str(tmp_path))
    amount_column = (
        "signed_amount" if "signed_amount" in report_df.columns else "total_amount"
    )
    written_rows = columns(tmp_path / name, "category_group", amount_column)
    expected = collect_tuples(
        report_df.orderBy("category_group", "line_no"), "category_group", amount_column
    )
    assert sorted(written_rows, key=lambda row: row[0]) == expected
    colliding_groups = columns(
        resolve_latest_version(tmp_path / name) / "group_slug=A_B", "category_group"
    )
    assert set(colliding_groups) == {("A B",), ("A/B",)}


def test_partition_names_fall_back_to_ascii_when_unicode_is_unsupported(
    spark, odd_data, tmp_path, monkeypatch
):
    monkeypatch.setattr(
        "spendsift.sinks.csv_reports.allows_any_letter", lambda *_: False
    )
    report_df = queries.group_category_summaries(spark, odd_data, str(tmp_path))
    assert all(path.name.isascii() for path in tmp_path.rglob("*"))
    assert_same_rows(
        columns(tmp_path, "category_group"), report_df.select("category_group")
    )


def test_slug_exceeding_directory_name_limit_round_trips(spark, tmp_path):
    df = spark.createDataFrame(
        [("a" * 200, 1), ("a" * 201, 2), ("007", 3)], ["group_slug", "n"]
    )
    report = Report(df, ["n"], ["group_slug"])
    report.write(str(tmp_path))
    assert_same_rows(report.read_back(str(tmp_path)), df)


def test_rows_with_known_positions_are_written_in_order_across_files(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr("spendsift.sinks.csv_reports._LINES_PER_FILE", 7)
    Report(spark.range(0, 100, 3).repartition(4), ["id"], places=100).write(
        str(tmp_path)
    )
    assert [int(row["id"]) for row in read_csv_lines(tmp_path)] == list(
        range(0, 100, 3)
    )


def test_wide_table_group_columns_are_case_sensitive(
    spark, odd_data, tmp_path, settings
):
    settings({"spark.sql.pivotMaxValues": "2"})
    cells = collect_tuples(queries.monthly_group_matrix(spark, odd_data, str(tmp_path)))
    header, *rows = read_csv_lines(tmp_path / "monthly_group_matrix", as_dicts=False)
    assert {"A/B", "a/b", "month"} <= set(header[1:])
    assert [row[0] for row in rows] == sorted({month for month, _, _ in cells})
    unpivoted = [
        (month, group, float(spend))
        for month, *spends in rows
        for group, spend in zip(header[1:], spends)
    ]
    assert_same_rows(unpivoted, cells)


def test_reads_report_for_single_source_dir(spark, odd_data, tmp_path):
    dataset = Dataset(spark, odd_data)
    tmp_path = tmp_path / "out {1}"
    write_folder_reports(
        statement_rows(spark, [{"source_dir": "old"}]), dataset.rulebook, tmp_path
    )
    write_folder_reports(dataset.rows, dataset.rulebook, tmp_path, buckets=3)
    assert read_folder_reports(spark, tmp_path, "old").count() == 0
    report_df = read_folder_reports(spark, tmp_path, "a/h2/card")
    assert collect_tuples(report_df, "line_no", "description") == sorted(
        (row["line_no"], row["description"])
        for row in run_sql_spec(odd_data, "per_folder_reports")
        if row["source_dir"] == "a/h2/card"
    )


def test_quarantine_does_not_overwrite_existing_directory(spark, odd_data, tmp_path):
    existing_file = tmp_path / "checked_rows" / "notes.txt"
    existing_file.parent.mkdir()
    existing_file.write_text("keep")
    with pytest.raises(AnalysisException, match="PATH_ALREADY_EXISTS"):
        quarantine_invalid_rows(Dataset(spark, odd_data).rows, str(tmp_path))
    assert existing_file.read_text() == "keep"


def test_every_row_is_accepted_or_quarantined_unchanged(spark, odd_data, tmp_path):
    df = Dataset(spark, odd_data).rows
    accepted_df, quarantined_df = quarantine_invalid_rows(df, f"{tmp_path}/out [1]")
    assert_same_rows(accepted_df.union(quarantined_df.drop("reasons")), df)


def test_dropped_duplicates_are_written_to_audit_table(spark, odd_data, tmp_path):
    deduplicated_df = quality.drop_overlap_repeats(
        spark, odd_data, str(tmp_path)
    ).select("row_id")
    dropped_df = spark.read.parquet(f"{tmp_path}/dropped_expenses").select("row_id")
    assert dropped_df.count() > 0
    assert_same_rows(
        deduplicated_df.union(dropped_df),
        Dataset(spark, odd_data).expenses.select("row_id"),
    )


def test_categorized_files_get_group_reports_only_if_they_have_groups(spark, tmp_path):
    ungrouped_csv = b"Category,_description_clean,_signed_amount\nCafes,TEA,-7\n"
    write_files(tmp_path, {"book.txt": CATEGORIZED_CSV, "flat.csv": ungrouped_csv})
    output_dir = tmp_path / "out"

    detail_columns = ["my.note", "_signed_amount", "absent"]
    reporting.report_enriched_files(
        spark, [tmp_path / "book.txt"], str(output_dir), detail_columns
    )
    assert columns(
        output_dir / "merchant_summary", "category_group", "total_amount"
    ) == [
        ("Food", -5),
        ("", -1),
        ("__ALL__", -6),
    ]
    assert columns(output_dir / "group_detail_tables", "my.note", "_signed_amount") == [
        ("first", -2),
        ("second", -3),
        ("", -5),
    ]
    assert columns(output_dir / "monthly_group_totals", "month", "total_amount") == [
        ("2024-01", -2),
        ("2024-02", -1),
    ]

    for target_dir in (output_dir, tmp_path / "fresh"):
        reporting.report_enriched_files(spark, [tmp_path / "flat.csv"], str(target_dir))
        assert columns(target_dir / "merchant_summary", "category") == [
            ("Cafes",),
            ("__ALL__",),
        ]
        assert read_csv_lines(target_dir / "group_detail_tables") == []
        assert read_csv_lines(target_dir / "monthly_group_totals") == []


def test_detail_columns_keep_source_values_and_do_not_affect_summary(spark, tmp_path):
    header = (
        "CategoryGroup,Category,CATEGORY,category,_signed_amount,Signed_Amount,is_total"
    )
    write_files(
        tmp_path, {"book.csv": f"{header}\nFood,Cafes,BANK,low,-2,99,yes\n".encode()}
    )
    detail_columns = [
        "__source_file",
        "CATEGORY",
        "category",
        "Category",
        "Signed_Amount",
        "is_total",
    ]
    output_dir = tmp_path / "out [2024]"
    reporting.report_enriched_files(
        spark, [tmp_path / "book.csv"], str(output_dir), detail_columns
    )
    summary = columns(output_dir / "merchant_summary", "category", "total_amount")
    assert summary == [("Cafes", -2), ("__ALL__", -2)]
    names, detail_row, total_row = (
        row[:7]
        for row in read_csv_lines(output_dir / "group_detail_tables", as_dicts=False)
    )
    assert names == [*detail_columns[:5], "is_total_", "signed_amount"]
    assert detail_row == ["book.csv", "BANK", "low", "Cafes", "99", "yes", "-2.0000"]
    assert total_row == [""] * 6 + ["-2.0000"]


def test_categorized_input_without_rows_raises(spark, tmp_path):
    write_files(tmp_path, {"header.csv": b"Category,_signed_amount\n"})
    for files in ([], [tmp_path / "header.csv"]):
        with pytest.raises(ValueError):
            reporting.report_enriched_files(spark, files, str(tmp_path / "out"))


def test_missing_or_unreadable_categorized_file_raises(spark, tmp_path):
    write_files(tmp_path, {"book.csv": CATEGORIZED_CSV})
    files = [tmp_path / "book.csv", tmp_path / "gone.csv"]
    with pytest.raises(FileNotFoundError, match="gone.csv"):
        reporting.report_enriched_files(spark, files, str(tmp_path / "out"))
    archive = TableArchive(
        make_file_table(spark, {"book.csv": CATEGORIZED_CSV, "locked.csv": None})
    )
    with pytest.raises(Exception, match="Cannot read locked.csv"):
        reporting.write_enriched_reports(archive, str(tmp_path / "out"))


def test_cli_statements_and_load_commands(spark, tmp_path, capsys):
    rules_csv = "priority,category,keyword\n" + "".join(
        f'{p},{c},"{k}"\n' for p, c, k in KEYWORD_RULES
    )
    write_files(tmp_path / "inbox", STATEMENTS)
    write_files(tmp_path, {"rules.csv": rules_csv.encode()})
    options = [
        f"{tmp_path}/inbox",
        "--keyword-rules",
        f"{tmp_path}/rules.csv",
        "--output",
    ]
    cli.main(["statements", *options, f"{tmp_path}/reports"])
    assert "-1296.3500" in capsys.readouterr().out
    details_dir = resolve_latest_version(tmp_path / "reports" / "group_detail_tables")
    assert len(read_csv_lines(details_dir / "group_slug=Travel")) == 3
    cli.main(["load", *options, f"{tmp_path}/stored"])
    assert "|loaded|3" in capsys.readouterr().out


def test_cli_runs_query_by_name(spark, odd_data, tmp_path):
    cli.main(["query", "group_category_summaries", odd_data, "--output", str(tmp_path)])
    row_count = spark.read.parquet(f"{tmp_path}/result").count()
    assert row_count == len(read_csv_lines(tmp_path / "group_category_summaries")) > 0
