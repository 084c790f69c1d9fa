"""Test the column functions that parse and normalize amounts, dates, text and paths."""

from datetime import UTC, date, datetime
from decimal import Decimal
from itertools import product

import hypothesis
import pytest
from hypothesis import strategies as st
from pyspark.sql.functions import lit

from spendsift.functions import dates, paths, text
from spendsift.functions.money import parse_money
from spendsift.operators.cleaning import (
    count_invalid_dates,
    clean_text,
    drop_blank_rows,
    with_parsed_dates,
)
from tests import by_hand
from tests.helpers import statement_rows, collect_tuples


def apply(spark, func, values):
    df = spark.createDataFrame([(value,) for value in values], "cell string")
    return dict(df.select("cell", func("cell")).collect())


def assert_function_outputs(spark, func, expected):
    assert apply(spark, func, expected) == expected


def generate_text_combinations(*parts):
    """Return a strategy for lists of strings, each concatenating one sample from every part."""
    text_strategy = st.tuples(*map(st.sampled_from, parts)).map("".join)
    return st.lists(text_strategy, min_size=150, max_size=300)


def test_parse_money_formats(spark):
    valid = {
        "$1,234.50": "1234.5",
        "($45.00)": "-45",
        "-$45.00": "-45",
        "$(4 )": "-4",
        " + 1": None,
        " $ 9.88\t": "9.88",
        ".5": "0.5",
        "12.": "12",
        "12,50": "1250",
        "1e3": "1000",
        "0.00005": "0.0001",
        "-0.00005": "-0.0001",
        "0.00004": "0",
        "0e999999999999": "0",
        "1e-999999999": "0",
        "0." + "3" * 90: "0.3333",
        "0" * 90 + "7": "7",
        "99999999999999.9999": "99999999999999.9999",
    }
    invalid = [
        "99999999999999.99995",
        "1e14",
        "1e999999999999",
        "(-5)",
        "( 5)",
        "$ (5)",
        "12-",
    ]
    invalid += [
        "1d",
        "€5",
        "٥",
        "NaN",
        "Infinity",
        "1_000",
        "1.2.3",
        ".",
        "5\x00",
        "",
        None,
    ]
    expected = {cell: value and Decimal(value) for cell, value in valid.items()}
    assert_function_outputs(spark, parse_money, expected | dict.fromkeys(invalid))


@hypothesis.settings(max_examples=12, deadline=None, database=None, derandomize=True)
@hypothesis.given(
    generate_text_combinations(
        ["", "", " ", "$", "$ ", " ,"],
        ["", "", "(", "-", "+", "(-"],
        ["", "0", "12", "$1,2", "99999999999999"],
        ["", ".", ".5", ".,99995"],
        ["", "", "", "e2", "E-$3", "e"],
        ["", "", ")", " )", "\n", ")$", ") $"],
    )
)
def test_parse_money_matches_reference_implementation(spark, cells):
    assert_function_outputs(
        spark, parse_money, {cell: by_hand.money(cell) for cell in cells}
    )


@pytest.mark.parametrize("policy", ["CORRECTED", "LEGACY", "EXCEPTION"])
def test_parse_date_formats(spark, settings, policy):
    settings({"spark.sql.legacy.timeParserPolicy": policy})
    jan_5_inputs = [
        "2024-01-05",
        " 2024-01-05T23:59:59\t",
        "1/5/2024",
        "01-05-2024",
        "jAN 5, 2024",
    ]
    invalid = [
        "2024-1-5",
        "2024-01-05 24:00:00",
        "1/5-2024",
        "1/5/24",
        "2/30/2024",
        "pending",
    ]
    invalid += [
        "1677-12-31",
        "2262-01-01",
        "Feb 29, 1900",
        "Foo 5, 2024",
        "5 January 2024",
        None,
    ]
    day_first = {"13/01/2024": date(2024, 1, 13), "29 Feb 2000": date(2000, 2, 29)}
    expected = (
        dict.fromkeys(jan_5_inputs, date(2024, 1, 5))
        | dict.fromkeys(invalid)
        | day_first
    )
    assert_function_outputs(spark, dates.parse_date, expected)


def test_parse_date_matches_reference_implementation(spark):
    tokens = ["0", "1", "02", "12", "13", "29", "31", "32", "feb", "Dec"]
    years = ["1677", "1678", "1999", "2023", "2024", "2261", "2262", "24"]
    formats = [
        "{y}-{a}-{b}",
        "{a}/{b}/{y}",
        "{a}-{b}-{y}\n",
        "{a} {b}, {y}",
        " {a} {b} {y}",
    ]
    cells = [
        fmt.format(a=a, b=b, y=y)
        for fmt, a, b, y in product(formats, tokens, tokens, years)
    ]
    assert_function_outputs(
        spark, dates.parse_date, {cell: by_hand.day(cell) for cell in cells}
    )


@pytest.mark.parametrize("zone", ["UTC", "Pacific/Kiritimati", "America/Los_Angeles"])
def test_dates_are_independent_of_session_time_zone(spark, settings, zone):
    settings({"spark.sql.session.timeZone": zone})
    timestamps = [
        datetime(1969, 12, 31, 23, 59, 59, 999999, UTC),
        datetime(2024, 3, 1, tzinfo=UTC),
    ]
    actual = (
        spark.range(1).select(*(dates.utc_date(lit(ts)) for ts in timestamps)).first()
    )
    assert list(actual) == [ts.date() for ts in timestamps]
    assert_function_outputs(spark, dates.parse_date, {"1 Mar 2024": date(2024, 3, 1)})


def test_trim_and_collapse_spaces_handle_unicode_whitespace(spark):
    padded = f"{by_hand.WHITESPACE}a \t b{by_hand.WHITESPACE}"
    assert_function_outputs(
        spark, text.trim, {padded: "a \t b", "\x1fa​": "\x1fa​", " ": "", None: None}
    )
    assert_function_outputs(spark, text.collapse_spaces, {"a b c \nd  e": "a b c d e"})


def test_merchant_name_keeps_only_letters(spark):
    expected = {
        "Café #12, Straße": "CAFÉ STRASSE",
        "лавка-7x": "ЛАВКА X",
        "12 / 🛒": None,
        "": None,
    }
    assert_function_outputs(spark, text.merchant_name, expected)


def test_slug(spark):
    expected = {
        "Goods & Services": "Goods___Services",
        " A/é.1 ": "A_é.1",
        "a🛒b": "a_b",
    }
    assert_function_outputs(spark, text.slug, expected | {"???": "uncategorized"})


def test_header_name_keeps_punctuation(spark):
    assert_function_outputs(
        spark,
        text.header_name,
        {" Posted  DATE ": "posted_date", "Amount ($)": "amount_($)"},
    )


def test_path_functions(spark):
    assert_function_outputs(
        spark, paths.is_csv_name, {"a.CSV ": True, "a.csv.bak": False, "a.csv/": False}
    )
    assert_function_outputs(spark, paths.folder_of, {"a/b/c.csv": "a/b", "c.csv": ""})
    assert_function_outputs(
        spark,
        paths.folders_above,
        {"a/b/c.csv": ["a", "a/b"], "c.csv": [], "/c.csv": [""]},
    )


def test_whitespace_only_category_does_not_fall_back_to_txn_type(spark):
    rows = [{"category": label, "txn_type": " Sale"} for label in ("N/A", " ", "Food ")]
    cleaned_df = clean_text(statement_rows(spark, rows))
    assert collect_tuples(cleaned_df, "existing_category") == [
        ("Sale",),
        (None,),
        ("Food",),
    ]


def test_drop_blank_rows_drops_only_rows_with_all_values_missing(spark):
    df = statement_rows(spark, [{"memo": "NULL", "debit": ""}, {"memo": " "}])
    assert collect_tuples(drop_blank_rows(df), "row_id") == [(2,)]


def test_date_parsing_preserves_raw_text(spark):
    df = with_parsed_dates(
        statement_rows(spark, [{"posted_date": "pending", "entry_date": "NA"}])
    )
    result_df = df.select("posted_date", "posted_date_text", count_invalid_dates())
    assert collect_tuples(result_df) == [(None, "pending", 1)]
