"""Test reading from folders and reading large files in splits."""

import os
import random

import pytest

from spendsift.functions.columns import union_by_name
from spendsift.sources import headerless, statements
from spendsift.sources.archives import TableArchive, filter_csv_files
from spendsift.sources.enriched import scan_enriched
from spendsift.sources.folders import FolderArchive, list_files
from spendsift.sources.layouts import bind_roles, normalize_headers
from tests.helpers import (
    assert_same_rows,
    make_file_table,
    read_table,
    table,
    collect_tuples,
    write_files,
)
from tests.odd_data import generate_fuzz_files

SIMPLE_CSV = b"Description,Amount\nTEA,-1\n"
SAMPLE_FILES = {"headed": SIMPLE_CSV, "bare": b"TEA,-1\n"}
READERS = [
    statements.scan_statements,
    statements.load_report,
    statements.audit_repairs,
    headerless.headerless_records,
]


@pytest.fixture(scope="module")
def on_disk(spark, tmp_path_factory):
    """Write fuzz files to a folder and return it with a DataFrame of its CSV files."""
    folder = tmp_path_factory.mktemp("exports")
    contents = generate_fuzz_files(random.Random(2))
    contents = {path: data for path, data in contents.items() if data is not None}
    write_files(folder, contents)
    files_df = make_file_table(
        spark, {f"{folder}/{path}": data for path, data in contents.items()}
    )
    return folder, filter_csv_files(files_df)


@pytest.mark.parametrize("read", READERS)
def test_folder_archive_matches_table_archive(spark, on_disk, read):
    folder, files_df = on_disk
    assert_same_rows(read(FolderArchive(spark, [folder])), read(TableArchive(files_df)))


@pytest.mark.parametrize("read", READERS)
def test_table_archive_split_reads_match_whole_file_reads(on_disk, read, settings):
    settings({"spark.sql.execution.arrow.maxRecordsPerBatch": "7"})
    _, files_df = on_disk
    assert_same_rows(
        read(TableArchive(files_df, large_file_bytes=9)), read(TableArchive(files_df))
    )


@pytest.mark.parametrize("read", READERS)
@pytest.mark.parametrize("range_bytes", [23, 400])
def test_byte_range_reads_match_whole_file_reads(spark, on_disk, read, range_bytes):
    folder, files_df = on_disk
    split_archive = FolderArchive(spark, [folder], large_file_bytes=range_bytes)
    assert_same_rows(read(split_archive), read(TableArchive(files_df)))


def test_enriched_split_reads_match_whole_file_reads(spark, odd_data, tmp_path):
    contents = {
        f"{tmp_path}/{file['file_path']}": file["file_text"].encode()
        for file in read_table(odd_data, "enriched_files")
    }
    write_files(tmp_path, contents)
    whole_file_df, *split_dfs = (
        scan_enriched(archive).drop("extra", "headers_found")
        for archive in (
            FolderArchive(spark, [tmp_path]),
            FolderArchive(spark, [tmp_path], large_file_bytes=100),
            TableArchive(make_file_table(spark, contents), large_file_bytes=100),
        )
    )
    for split_df in split_dfs:
        assert_same_rows(split_df, whole_file_df)


def test_load_report_lists_each_requested_csv_once(spark, tmp_path):
    names = ["a.csv", "_b.CSV", ".c.csv", "deep/x.csv/[d] +%20*.csv"]
    write_files(
        tmp_path,
        {**dict.fromkeys(names, SIMPLE_CSV), "zero.csv": b"", "notes.txt": SIMPLE_CSV},
    )
    (tmp_path / "deep" / "loop").symlink_to(tmp_path)
    input_paths = [f"{tmp_path}/", f"file://{tmp_path}/a.csv"]
    input_paths += [tmp_path / "no.csv", tmp_path / "notes.txt"]
    expected = [(f"{tmp_path}/{name}", "loaded", 1) for name in names]
    expected += [
        (f"{tmp_path}/zero.csv", "empty", 0),
        (f"{tmp_path}/no.csv", "missing", 0),
    ]
    assert_same_rows(
        statements.load_report(FolderArchive(spark, input_paths)).drop("error"),
        expected,
    )


@pytest.mark.parametrize("large_file_bytes", [10, 1000])
def test_file_deleted_after_listing_does_not_fail_load(
    spark, tmp_path, large_file_bytes
):
    write_files(tmp_path, {"kept.csv": SIMPLE_CSV, "lost.csv": SIMPLE_CSV})
    archive = FolderArchive(spark, [tmp_path], large_file_bytes=large_file_bytes)
    assert archive.requested().count() == 2
    (tmp_path / "lost.csv").unlink()
    loaded_row, deleted_row = collect_tuples(
        statements.load_report(archive).orderBy("file_path").drop("file_path")
    )
    assert loaded_row == ("loaded", 1, None)
    assert deleted_row[:2] == ("unreadable", 0) and deleted_row[2].startswith(
        "FileNotFoundError"
    )


def test_non_utf8_names_are_reported_only_for_csv_files_and_directories(
    spark, tmp_path
):
    names = [b"good.csv", b"caf\xe9.txt", b"caf\xe9.csv", b"d\xfc/inner.csv"]
    write_files(tmp_path, dict.fromkeys(map(os.fsdecode, names), SIMPLE_CSV))
    unreadable = ("unreadable", 0, "The name is not valid UTF-8.")
    expected = [
        ("good.csv", "loaded", 1, None),
        (r"caf\xe9.csv", *unreadable),
        (r"d\xfc", *unreadable),
    ]
    report_df = statements.load_report(FolderArchive(spark, [tmp_path]))
    assert_same_rows(
        report_df, [(f"{tmp_path}/{name}", *rest) for name, *rest in expected]
    )


def test_large_file_is_read_until_header_is_complete(spark, tmp_path):
    blank_line = b"," * 999 + b"\n"
    contents = {
        f"{num_lines}.csv": blank_line * num_lines + SIMPLE_CSV
        for num_lines in (500, 4600)
    }
    contents["tall.csv"] = (
        b'"' + b"note\n" * 300_000 + b'",Description,Amount\nx,TEA,-1\n'
    )
    write_files(tmp_path, {**contents, "blank.csv": blank_line * 1100})
    report_df = statements.load_report(
        FolderArchive(spark, [tmp_path], large_file_bytes=400_000)
    )
    assert_same_rows(
        report_df.select("status", "rows_read"), [("loaded", 1)] * 3 + [("empty", 0)]
    )


@pytest.mark.parametrize("read", READERS)
def test_table_archive_reads_only_requested_files(spark, read):
    contents = {
        f"{folder}/{name}.csv": data
        for folder in "ab"
        for name, data in SAMPLE_FILES.items()
    }
    files_df = make_file_table(spark, contents)
    filtered_archive = TableArchive(files_df, table(spark, "input_paths", [("a",)]))
    assert_same_rows(
        read(filtered_archive), read(TableArchive(files_df.filter("file_path < 'b'")))
    )


def test_listing_is_complete_when_entries_exceed_task_limit(spark, tmp_path):
    names = [f"{a}/{b}/{c}.csv" for a in "xyz" for b in "uv" for c in "12"]
    write_files(tmp_path, dict.fromkeys(names, SIMPLE_CSV))
    listing_df = list_files(spark, [str(tmp_path)], entries_per_task=1).drop("error")
    assert_same_rows(
        listing_df, [(f"{tmp_path}/{name}", "file", len(SIMPLE_CSV)) for name in names]
    )


def test_parsed_values_are_independent_of_csv_dialect(spark):
    records = [
        ["Amount", "PAYEE"],
        ["-1", "Café; 'a' \"b\" | c,\nd"],
        ["2"],
        ["3", "x", "lost"],
    ]

    def render_csv(delimiter, quote, line_ending):
        lines = [
            delimiter.join(
                quote + cell.replace(quote, quote * 2) + quote for cell in record
            )
            for record in records
        ]
        return line_ending.join(["Table 1", *lines, delimiter, lines[0]])

    contents = [
        render_csv(delimiter, quote, line_ending).encode(encoding)
        for delimiter in ",;\t|"
        for quote in "\"'"
        for line_ending in ("\n", "\r\n", "\r")
        for encoding in ("utf-8", "utf-8-sig", "mac_roman")
    ]
    files_df = make_file_table(
        spark, {f"{index}.csv": data for index, data in enumerate(contents)}
    )
    statements_df = statements.scan_statements(TableArchive(files_df))
    expected = [(1, "-1", records[1][1]), (2, "2", None), (3, "3", "x")] * len(contents)
    assert_same_rows(
        statements_df.select("source_row", "amount", "description"), expected
    )


def test_fallback_encoding_is_configurable(spark):
    files_df = make_file_table(spark, {"a.csv": "Payee,Amt\nCafé €,1".encode("cp1252")})
    statements_df = statements.scan_statements(
        TableArchive(files_df, fallback_encoding="cp1252")
    )
    assert collect_tuples(statements_df, "description") == [("Café €",)]


def test_assign_roles_maps_headerless_columns(spark):
    files_df = make_file_table(spark, {"bank/a.csv": b"2024-01-05;-4.50;TEA\n"})
    records_df = headerless.headerless_records(TableArchive(files_df))
    statements_df = headerless.assign_roles(
        records_df, {"amount": "col_2", "description": "col_3"}
    )
    assert collect_tuples(
        statements_df, "source_dir", "description", "amount", "debit"
    ) == [("bank", "TEA", "-4.50", None)]
    with pytest.raises(ValueError, match="price"):
        headerless.assign_roles(records_df, {"price": "col_2"})


def test_bind_roles_maps_bank_columns_to_statement_schema(spark):
    first_bank_df = spark.createDataFrame(
        [("n", "TEA", -1.5, "N/A", "Sale")], ["Memo", "PAYEE", "Amt", "Cat", "Type"]
    )
    second_bank_df = spark.createDataFrame(
        [("1/5/2024", "BUS", "2")], [" Posted  Date", "Details", "Outflow"]
    )
    assert normalize_headers(second_bank_df).columns == [
        "posted_date",
        "details",
        "outflow",
    ]
    statements_df = union_by_name(map(bind_roles, [first_bank_df, second_bank_df]))
    assert collect_tuples(
        statements_df, "posted_date", "description", "debit", "amount", "bank_label"
    ) == [
        (None, "TEA", None, "-1.5", "Sale"),
        ("1/5/2024", "BUS", "2", None, None),
    ]
    with pytest.raises(ValueError, match="description"):
        bind_roles(second_bank_df.drop("Details"))
