"""Test the raw-file queries against a pure-Python reference implementation."""

from collections import Counter, defaultdict
from itertools import pairwise
from operator import itemgetter

import pytest

from spendsift.plans import queries as jobs
from spendsift.quality.queries import layout_changes
from spendsift.sources import queries
from spendsift.sql_specs import load_sql_spec
from spendsift.streaming.queries import stream_statement_files
from tests import by_hand
from tests.helpers import (
    NOON,
    assert_same_rows,
    read_table,
    run_sql,
    run_sql_spec,
    collect_tuples,
    write_dataset,
)


@pytest.fixture(scope="module")
def statements(data_dir):
    return {
        file["file_path"]: by_hand.Statement(file["file_bytes"])
        for file in read_table(data_dir, "statement_files")
        if file["file_bytes"] is not None
        and file["file_path"].strip().lower().endswith(".csv")
    }


@pytest.fixture(scope="module")
def report(data_dir, statements):
    """Map each requested path to its load status and row count."""
    load_results = {}
    for file in run_sql_spec(data_dir, "discover_files"):
        if statement := statements.get(file["file_path"]):
            load_results[file["file_path"]] = (
                statement.status,
                len(list(statement.rows())),
            )
        else:
            load_results[file["file_path"]] = (
                "unreadable" if file["found"] else "missing",
                0,
            )
    return load_results


@pytest.fixture(scope="module")
def enriched(data_dir):
    rows = []
    for file in read_table(data_dir, "enriched_files"):
        for row_number, row in enumerate(
            by_hand.parse_enriched_rows(file["file_text"]), start=1
        ):
            text = row.get("_signed_amount") or ""
            amount = None if set(text) & set("$,()") else by_hand.money(text)
            rows.append(
                {
                    **row,
                    "path": file["file_path"],
                    "number": row_number,
                    "amount": amount,
                }
            )
    return rows


def filter_by_status(statements, status):
    return {path: file for path, file in statements.items() if file.status == status}


def get_scanned_rows(statements, paths):
    return [
        (*path.rpartition("/")[::2], *row)
        for path in paths
        for row in statements[path].rows()
    ]


def write_statement_dataset(output_dir, data_dir, rows):
    """Write scanned rows as a dataset's statement_rows table so the SQL specs can run on them."""
    columns = (
        "source_dir source_file source_row transaction_date posted_date entry_date"
    )
    columns = f"{columns} description category debit credit amount".split()
    records = [
        {"row_id": row_id, "loaded_at": NOON, **dict(zip(columns, row))}
        for row_id, row in enumerate(rows)
    ]
    rules = {
        name: read_table(data_dir, name) for name in ("keyword_rules", "group_rules")
    }
    return write_dataset(output_dir, statement_rows=records, **rules)


def build_summary_rows(rows, key_func):
    counts, totals = Counter(), defaultdict(int)
    for row in rows:
        key = (*key_func(row), row.get("_description_clean"))
        counts[key] += key[-1] is not None
        totals[key] += row["amount"] or 0
    return [(*key, False, counts[key], totals[key]) for key in totals]


def build_total_row(rows):
    return (
        "__TOTAL__",
        True,
        sum(row[-2] for row in rows),
        sum(row[-1] for row in rows),
    )


def build_detail_tables(rows, build_footer):
    """Yield (group, amount, cells) rows numbered per group, ending each group with a total row."""
    groups = defaultdict(list)
    for group, *row in rows:
        groups[group].append(row)
    for group, items in groups.items():
        lines = [cells for _, cells in items] + [
            build_footer(sum(amount or 0 for amount, _ in items))
        ]
        for line_no, row in enumerate(lines, start=1):
            yield (group, by_hand.slugify(group), line_no, line_no == len(lines), *row)


def test_profile_files(spark, data_dir, statements):
    expected = [
        (
            path,
            file.encoding,
            file.line_ending,
            file.delimiter,
            file.quote,
            file.has_header,
        )
        for path, file in statements.items()
    ]
    assert_same_rows(queries.profile_files(spark, data_dir), expected)


def test_resolve_roles(spark, data_dir, statements):
    expected = [
        (path, "|".join(file.names), len(file.names), *file.roles.values())
        for path, file in statements.items()
        if file.names
    ]
    assert_same_rows(queries.resolve_roles(spark, data_dir), expected)


def test_scan_statements(spark, data_dir, statements):
    assert_same_rows(
        queries.scan_statements(spark, data_dir),
        get_scanned_rows(statements, statements),
    )


def test_load_report(spark, data_dir, report):
    expected = [(path, *load_result) for path, load_result in report.items()]
    assert_same_rows(queries.load_report(spark, data_dir), expected)


def test_scan_headerless(spark, data_dir, statements):
    expected = [
        (
            path,
            row_number,
            f"col_{index + 1}",
            by_hand.normalize_null(dict(enumerate(record)).get(index)),
        )
        for path, file in filter_by_status(statements, "no_header").items()
        for row_number, record in enumerate(file.kept, start=1)
        for index in range(max(map(len, file.kept)))
    ]
    assert_same_rows(queries.scan_headerless(spark, data_dir), expected)


def test_guess_headerless_roles(spark, data_dir, statements):
    role_scorers = [
        lambda cell: by_hand.day(cell) is not None,
        lambda cell: "." in cell and by_hand.money(cell) is not None,
        lambda cell: sum(map(str.isalpha, by_hand.normalize_null(cell) or "")),
    ]
    expected = []
    for path, file in filter_by_status(statements, "no_header").items():
        unassigned, role_columns = list(range(max(map(len, file.kept)))), []
        for scorer in role_scorers:
            scores = {
                i: sum(scorer(r[i]) for r in file.kept if i < len(r))
                for i in unassigned
            }
            best_index = max(
                (i for i in unassigned if scores[i]), key=scores.get, default=None
            )
            unassigned = [index for index in unassigned if index != best_index]
            role_columns.append(None if best_index is None else f"col_{best_index + 1}")
        expected.append((path, len(file.kept), *role_columns))
    assert_same_rows(queries.guess_headerless_roles(spark, data_dir), expected)


def test_record_repair_audit(spark, data_dir, statements):
    expected = []
    for path, file in filter_by_status(statements, "loaded").items():
        num_columns = len(file.header)
        header_count = sum(
            record[:num_columns] == file.header for record in file.records
        )
        counts = [
            len(file.records),
            header_count,
            len(file.records) - header_count - len(file.kept),
            len(file.kept),
            sum(len(record) < num_columns for record in file.kept),
            sum(len(record) > num_columns for record in file.kept),
            sum(
                bool(set(record[num_columns:]) - by_hand.NULL_VALUES)
                for record in file.kept
            ),
        ]
        expected.append((path, file.lines_skipped, *counts))
    assert_same_rows(queries.record_repair_audit(spark, data_dir), expected)


def test_layout_changes(spark, data_dir, statements):
    sorted_files = sorted(
        (file["file_path"].rpartition("/")[0], file["modified_at"], file["file_path"])
        for file in read_table(data_dir, "statement_files")
        if file["file_path"] in statements and statements[file["file_path"]].names
    )
    expected = []
    for (old_folder, _, old_path), (folder, _, path) in pairwise(sorted_files):
        old, new = statements[old_path], statements[path]
        headers = "|".join(old.names), "|".join(new.names)
        delimiter_changed = old.delimiter != new.delimiter
        role_lost = any(old.roles[role] and not new.roles[role] for role in old.roles)
        if folder == old_folder and (delimiter_changed or headers[0] != headers[1]):
            expected.append((path, old_path, *headers, delimiter_changed, role_lost))
    assert_same_rows(layout_changes(spark, data_dir), expected)


def test_statements_to_reports(spark, data_dir, statements, report, tmp_path):
    rows = get_scanned_rows(statements, set(report) & set(statements))
    summary = run_sql(
        write_statement_dataset(tmp_path, data_dir, rows),
        load_sql_spec("merchant_summary"),
    )
    assert_same_rows(
        jobs.statements_to_reports(spark, data_dir), summary.drop_columns("line_no")
    )


def test_statement_detail_tables(spark, data_dir, statements, report, tmp_path):
    paths = set(report) & set(statements)
    reference_dir = write_statement_dataset(
        tmp_path, data_dir, get_scanned_rows(statements, paths)
    )
    records = {
        path.rpartition("/")[::2]: list(statements[path].named_cells())
        for path in paths
    }
    source_key = itemgetter("source_dir", "source_file", "source_row")
    detail_rows = []
    for expense in sorted(run_sql_spec(reference_dir, "labelled"), key=source_key):
        cells = records[source_key(expense)[:2]][expense["source_row"] - 1]
        dates = map(
            by_hand.day, map(cells.get, ("posted_date", "transaction_date", "date"))
        )
        texts = map(
            cells.get, ("description", "details", "payee", "memo", "debit", "amount")
        )
        fields = itemgetter("signed_amount", "category", "source_file", "source_dir")(
            expense
        )
        output_cells = (
            *dates,
            *(text and text.strip(by_hand.WHITESPACE) for text in texts),
            *fields,
        )
        detail_rows.append((expense["category_group"], fields[0], output_cells))

    def build_footer(total):
        return (*[None] * 3, "__GROUP_TOTAL__", *[None] * 5, total, *[None] * 3)

    expected = list(build_detail_tables(detail_rows, build_footer))
    assert_same_rows(jobs.statement_detail_tables(spark, data_dir), expected)


def test_resume_statement_load(spark, data_dir, statements, report, tmp_path):
    rows = get_scanned_rows(statements, set(report) & set(statements))
    expenses_by_source = defaultdict(list)
    for expense in run_sql_spec(
        write_statement_dataset(tmp_path, data_dir, rows), "labelled"
    ):
        expenses_by_source[expense["source_dir"], expense["source_file"]].append(
            expense
        )
    expected = []
    for path, load_result in report.items():
        expenses = expenses_by_source[path.rpartition("/")[::2]]
        matched_count = sum(
            expense["matched_category"] is not None for expense in expenses
        )
        total = sum(expense["signed_amount"] for expense in expenses)
        expected.append((path, *load_result, len(expenses), matched_count, total))
    assert_same_rows(jobs.resume_statement_load(spark, data_dir), expected)


def test_stream_statement_files(spark, data_dir, statements, tmp_path):
    reference_dir = write_statement_dataset(
        tmp_path, data_dir, get_scanned_rows(statements, statements)
    )
    sink_df = stream_statement_files(spark, data_dir)
    assert_same_rows(
        sink_df,
        collect_tuples(
            run_sql(reference_dir, load_sql_spec("labelled")), *sink_df.columns
        ),
    )


def test_scan_enriched(spark, data_dir, enriched):
    expected = [
        (
            row["path"],
            row["number"],
            row["path"].rpartition("/")[2],
            by_hand.day(row.get("posted_date")),
            row.get("_description_clean"),
            row["amount"],
            *map(row.get, ("Category", "CategoryOriginal", "CategoryGroup")),
        )
        for row in enriched
    ]
    assert_same_rows(queries.scan_enriched(spark, data_dir), expected)


def test_enriched_files_to_reports(spark, data_dir, enriched):
    def get_group_key(row):
        return row.get("CategoryGroup"), row.get("CategoryOriginal", row["Category"])

    summary_rows = build_summary_rows(enriched, get_group_key)
    expected = [*summary_rows, ("__ALL__", "__ALL__", *build_total_row(summary_rows))]
    assert_same_rows(jobs.enriched_files_to_reports(spark, data_dir), expected)


def test_enriched_detail_tables(spark, data_dir, enriched):
    detail_rows = []
    for row in sorted(enriched, key=itemgetter("path", "number")):
        if row.get("CategoryGroup") is not None:
            cells = map(row.get, ("posted_date", "description", "memo", "amount"))
            category = row.get("CategoryOriginal", row["Category"])
            file_name = row["path"].rpartition("/")[2]
            detail_rows.append(
                (row["CategoryGroup"], row["amount"], (*cells, category, file_name))
            )
    label = "__GROUP_TOTAL__" if any("description" in row for row in enriched) else None
    expected = build_detail_tables(
        detail_rows, lambda total: (None, label, None, total, None, None)
    )
    assert_same_rows(jobs.enriched_detail_tables(spark, data_dir), list(expected))


def test_enriched_flat_report(spark, data_dir, enriched):
    def get_sort_key(row):
        category, description, _, _, total = row
        return (
            category is None,
            category or "",
            -total,
            description is None,
            description or "",
        )

    rows = sorted(
        build_summary_rows(enriched, lambda row: (row["Category"],)), key=get_sort_key
    )
    numbered_rows = enumerate([*rows, ("__ALL__", *build_total_row(rows))], start=1)
    expected = [(line_no, *row) for line_no, row in numbered_rows]
    assert_same_rows(jobs.enriched_flat_report(spark, data_dir), expected)
