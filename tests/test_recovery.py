"""Test that the original transactions are recovered from synthetically corrupted exports."""

from collections import Counter, defaultdict

import pytest

from spendsift.operators.signs import infer_sign_modes
from spendsift.sources.queries import recover_damaged_files
from spendsift.sources.recovery import recover_transactions
from tests import by_hand
from tests.helpers import make_file_table, read_table, collect_tuples

TRANSACTIONS = [
    ("2024-01-05", "CAFÉ MÜLLER", "-4.50"),
    ("2024-01-06", "OAK & SONS, LTD", "-1200.00"),
    ("2024-01-07", "Señor Taco", "-9.25"),
]
HEADER = "Posted Date,Description,Amount\n"
LINES = [
    f'{day},"{description}",{amount}\n' for day, description, amount in TRANSACTIONS
]
BODY = "".join(LINES)
PREAMBLE = "Statement of account\nCredit limit;5000\nBalance,2024-01-01,10.00\n\n"
MULTILINE_CELL = "\n".join(f"item {number}, part, size" for number in range(60))

MALFORMED_FILES = {
    "latin": ((HEADER + BODY).encode("latin-1"), {"encoding"}),
    "mixed_encodings": (
        (HEADER + LINES[0] + LINES[1]).encode("utf-8-sig")
        + LINES[2].encode("mac_roman"),
        {"byte_order_mark,encoding"},
    ),
    "preamble": (PREAMBLE * 40 + HEADER + BODY, {"preamble"}),
    "misleading_preamble": (
        'Amount|in dollars\n"Gold plan\nDetails|overleaf\n'
        + HEADER
        + BODY
        + "\nEnd of statement",
        {"preamble"},
    ),
    "glued": (
        (HEADER + LINES[0] + LINES[1]).encode()
        + (HEADER + LINES[2]).encode("utf-8-sig"),
        {"byte_order_mark"},
    ),
    "loose_names": ("Posting Date,Narrative,Amount ($)\n" + BODY, {"header_names"}),
    "no_header": (BODY, {"no_header"}),
    "two_layouts": (
        HEADER
        + LINES[0]
        + LINES[1]
        + "Amt|Payee|Posted Date\n-9.25|Señor Taco|2024-01-07",
        {"", "new_header"},
    ),
    "mixed_delimiters": (HEADER + BODY.replace(",", ";", 2), {"", "delimiter"}),
    "open_quote": (HEADER + BODY.replace('MÜLLER"', "MÜLLER"), {"", "quoting"}),
    "bare_comma": (HEADER + BODY.replace('"', ""), {"", "split_cell"}),
    "bare_thousands": (HEADER + BODY.replace("1200", "1,200"), {"", "split_cell"}),
}
VALID_FILES = {
    "plain": HEADER + BODY,
    "mac": (HEADER + BODY).encode("mac_roman"),
    "titled": "Table 1,,\n"
    + HEADER
    + BODY
    + HEADER
    + '2024-01-08,"two\nlines ""quoted""",1.00',
    "tall_cell": HEADER + BODY + f'2024-01-08,"{MULTILINE_CELL}",-100.00',
    "junk": b"\x89\x01\x02\x93\x8b",
    "zero": b"",
    "unreadable": None,
}


@pytest.fixture(scope="module")
def recovered(spark):
    contents = {
        name: content for name, (content, _) in MALFORMED_FILES.items()
    } | VALID_FILES
    files = {
        f"{n}.csv": c.encode() if isinstance(c, str) else c for n, c in contents.items()
    }
    rows_by_file = {}
    for row in (
        recover_transactions(make_file_table(spark, files))
        .orderBy("source_row")
        .collect()
    ):
        rows_by_file.setdefault(row.source_file.removesuffix(".csv"), []).append(row)
    return rows_by_file


@pytest.mark.parametrize("name", MALFORMED_FILES)
def test_recovers_all_transactions(recovered, name):
    rows = recovered[name]
    assert [
        (row.posted_date, row.description, row.amount) for row in rows
    ] == TRANSACTIONS
    assert [row.source_row for row in rows] == [1, 2, 3]
    assert {row.repairs for row in rows} == MALFORMED_FILES[name][1]


def test_skips_valid_and_unrecoverable_files(recovered):
    assert set(recovered) == set(MALFORMED_FILES)


def test_quote_repair_preserves_multiline_fields_and_records_without_amounts(spark):
    expected_by_record = {
        'x,"LOST QUOTE,-1': ("LOST QUOTE", "-1"),
        f'x,"{MULTILINE_CELL}",-100': (MULTILINE_CELL, "-100"),
        f'x,"{MULTILINE_CELL}"': (MULTILINE_CELL, None),
        'x,"OAK, LTD "EAST" SIDE",pending': ('OAK, LTD "EAST" SIDE', "pending"),
        'x;"two\nlines, and, commas";-3': ("two\nlines, and, commas", "-3"),
    }
    files_df = make_file_table(
        spark, {"a.csv": (HEADER + "\n".join(expected_by_record)).encode()}
    )
    recovered_df = recover_transactions(files_df).orderBy("source_row")
    assert collect_tuples(recovered_df, "description", "amount") == list(
        expected_by_record.values()
    )


def test_encoding_repair_preserves_field_that_determines_sign_mode(spark):
    content = "Payee,Debit,Amount\nCAFÉ MÜLLER,pending,\nWAGES,,900\n".encode("latin-1")
    recovered_df = recover_transactions(make_file_table(spark, {"a.csv": content}))
    assert collect_tuples(infer_sign_modes(recovered_df), "sign_mode") == [("debit",)]


@pytest.fixture(scope="module")
def salvaged(spark, data_dir):
    """Return the raw content and recovered rows of each file that needed repair."""
    files = read_table(data_dir, "statement_files") + read_table(
        data_dir, "damaged_files"
    )
    contents = {
        file["file_path"].rpartition("/")[::2]: file["file_bytes"] for file in files
    }
    rows_by_file = defaultdict(list)
    for row in recover_damaged_files(spark, data_dir).collect():
        rows_by_file[row.source_dir, row.source_file].append(row)
    assert rows_by_file
    return [(contents[source], rows) for source, rows in rows_by_file.items()]


def test_recovered_amounts_appear_in_source_file(salvaged):
    for content, rows in salvaged:
        cells = {cell for row in rows for cell in (row.debit, row.credit, row.amount)}
        for cell in (cell for cell in cells if by_hand.money(cell) is not None):
            assert cell.strip(by_hand.WHITESPACE).replace(
                ",", ""
            ).encode() in content.replace(b",", b"")


def test_parseable_records_are_preserved_unless_repair_changes_file_structure(salvaged):
    def strip_non_ascii(cells):
        return tuple(cell and cell.encode("ascii", "ignore") for cell in cells)

    for content, rows in salvaged:
        reference = by_hand.Statement(content)
        repairs = {name for row in rows for name in row.repairs.split(",")}
        if reference.status == "loaded" and repairs <= {"", "encoding"}:
            expected = Counter(strip_non_ascii(row[1:]) for row in reference.rows())
            assert Counter(strip_non_ascii(row[3:-1]) for row in rows) == expected
        elif reference.status == "loaded" and not repairs & {
            "new_header",
            "preamble",
            "quoting",
        }:
            assert len(rows) == len(reference.kept) or repairs & {
                "byte_order_mark",
                "delimiter",
            }
