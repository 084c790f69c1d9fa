"""Test sign inference, keyword matching and category grouping against hand-computed results."""

import pytest

from spendsift.dataset import Dataset
from spendsift.operators import signs
from spendsift.operators.categorize import Rulebook
from spendsift.operators.cleaning import clean_text
from spendsift.operators.expenses import find_expenses, find_numbered_expenses
from spendsift.operators.keywords import KeywordMatcher
from spendsift.reports import queries
from spendsift.reports.audit import percentage
from spendsift.sources.starter_rules import starter_rulebook
from tests.helpers import (
    read_csv_lines,
    get_physical_plan,
    rulebook,
    statement_rows,
    table,
    collect_tuples,
)


def make_amount_rows(num_negative, num_positive):
    return [{"amount": "-1"}] * num_negative + [{"amount": "1"}] * num_positive


def labels(spark, rule_set, cases):
    rows = [
        {"description": description, "category": label} for description, label in cases
    ]
    labelled_df = rule_set.categorize(clean_text(statement_rows(spark, rows))).orderBy(
        "row_id"
    )
    return dict(
        zip(
            cases,
            collect_tuples(
                labelled_df, "matched_keyword", "category", "category_group"
            ),
        )
    )


def test_infer_sign_modes(spark):
    files = {
        "any debit": ([{"debit": "junk"}, *make_amount_rows(5, 0)], "debit"),
        "missing debits": ([{"debit": "N/A", "amount": "-1"}], "amount_negative"),
        "1 to 9": (make_amount_rows(1, 9), "amount_negative"),
        "1 to 10": (make_amount_rows(1, 10), "amount_positive"),
        "2 to 14": (make_amount_rows(2, 14), "amount_negative"),
        "2 to 15": (make_amount_rows(2, 15), "amount_positive"),
        "zeros": ([{"amount": "-0.00004"}, {"amount": "x"}], "amount_positive"),
        "credits": ([{"credit": "5"}], "credit_only"),
        "nothing": ([{"description": "x"}], "unknown"),
    }
    rows = [
        {**row, "source_file": name}
        for name, (rows, _) in files.items()
        for row in rows
    ]
    modes = dict(
        collect_tuples(
            signs.infer_sign_modes(statement_rows(spark, rows)),
            "source_file",
            "sign_mode",
        )
    )
    assert modes == {name: mode for name, (_, mode) in files.items()}


def test_sign_inference_ratio_is_configurable(spark):
    df = statement_rows(spark, make_amount_rows(1, 9))
    assert find_expenses(df).count() == 1
    assert find_expenses(df, ratio=2).count() == 9


def test_sign_is_inferred_separately_for_same_file_name_in_different_folders(spark):
    rows = [{"source_dir": "a", "amount": "-3"}, {"source_dir": "b", "amount": "4"}]
    expenses_df = find_expenses(statement_rows(spark, rows)).orderBy("row_id")
    assert collect_tuples(expenses_df, "signed_amount") == [(-3,), (-4,)]


def test_sign_inference_and_row_numbering_span_all_slices_of_large_file(spark):
    df = statement_rows(spark, make_amount_rows(1500, 9000)).repartition(5)
    assert signs.with_source_slice(df).select("source_slice").distinct().count() > 3
    expenses_df = find_numbered_expenses(df).orderBy("row_id")
    assert collect_tuples(expenses_df, "row_index", "row_id") == list(
        enumerate(range(1501, 10501))
    )


def test_rule_precedence(spark):
    expected = {
        ("HOTEL COFFEE", None): ("COFFEE", "Coffee", "Household"),
        ("BUS TO AIRLINE", None): ("BUS", "Airfare", "Trips"),
        ("WHOLE FOODS", None): ("FOODS", "Dining", "Household"),
        ("SPA TREATMENT", None): ("ATM", "Cash & ATM", "Cash & ATM"),
        ("RIDE  EATS", None): ("RIDE", "Transit", "Transit"),
        ("epay order", "Shopping"): ("EPAY", "Mobile Pay", "Mobile Pay"),
        ("AA 0012", None): ("AA ", "Airfare", "Trips"),
        ("BATTERY AA ", None): (None, "Uncategorized", "Uncategorized"),
        ("ZZ", " GROCERY"): (None, "GROCERY", "Household"),
        ("ZZ", "grocery store"): (None, "grocery store", "grocery store"),
        ("x" * 50_000 + "hotel", None): ("HOTEL", "Lodging", "Trips"),
    }
    assert labels(spark, rulebook(spark), expected) == expected


def test_tie_breaking_and_unicode_case_insensitivity(spark):
    keyword_rules = [
        (1, "B", "tea"),
        (1, "A", "TEA"),
        (1, "C", "tea room"),
        (1, "D", "straße"),
    ]
    rule_set = rulebook(
        spark, keyword_rules, [(2, "a|c", "Second"), (1, r"ÉP[_\s]*X|c", "First")]
    )
    expected = {
        ("🛒 tea", None): ("TEA", "A", "Second"),
        ("tea room", None): ("TEA ROOM", "C", "First"),
        ("STRASSE tea room", None): ("STRASSE", "D", "D"),
        ("?", "ép_ x"): (None, "ép_ x", "First"),
    }
    assert labels(spark, rule_set, expected) == expected


def test_empty_rulebook_falls_back_to_bank_category(spark):
    expected = {("HOTEL", "Stay"): (None, "Stay", "Stay")}
    assert labels(spark, rulebook(spark, [], []), expected) == expected


@pytest.mark.parametrize("count", [1000, 10_001])
def test_large_group_rule_sets_apply_in_order(spark, count):
    rules = [(i, f"label {i}", f"Group {i // 500}") for i in range(count - 1)]
    rule_set = rulebook(spark, [], [(count, "label 7|last", "Last"), *rules])
    groups = {
        "LABEL 7": "Group 0",
        "label 900": "Group 1",
        "last": "Last",
        "own": "own",
    }
    expected = {("?", label): (None, label, group) for label, group in groups.items()}
    assert labels(spark, rule_set, expected) == expected


def test_starter_rules(spark):
    expected = {
        ("Main St Auto Spa", None): ("AUTO SPA", "Car Care", "Car Care"),
        ("ESPRESSO BAR", None): ("ESPRESSO", "Coffee", "Household"),
        ("Route 9 Fuel", None): ("FUEL", "Gas/Automotive", "Travel"),
        ("?", "Food & Dining"): (None, "Food & Dining", "Household"),
    }
    assert labels(spark, starter_rulebook(spark), expected) == expected


@pytest.mark.parametrize("data", ["tiny_data", "odd_data"])
def test_join_fallback_matches_broadcast_results(spark, request, data):
    dataset = Dataset(spark, request.getfixturevalue(data))
    rules_df = dataset.table("draft_rules")
    df = dataset.rows.select("row_id", "description")
    broadcast_matcher = KeywordMatcher(rules_df)
    join_matcher = KeywordMatcher(rules_df, max_broadcast_rules=3)
    for method in (KeywordMatcher.with_hits, KeywordMatcher.with_winner):
        results = [
            method(matcher, df).orderBy("row_id")
            for matcher in (broadcast_matcher, join_matcher)
        ]
        assert results[0].collect() == results[1].collect()


def test_keyword_matches_are_deduplicated(spark):
    matcher = KeywordMatcher(
        table(spark, "keyword_rules", [(2, "A", "ab"), (1, "B", "b")] * 2)
    )
    (row,) = matcher.with_hits(
        statement_rows(spark, [{"description": "abab"}])
    ).collect()
    assert [hit.keyword for hit in row.hits] == ["B", "AB"]


def test_audit_tables_account_for_every_expense(spark, tiny_data, tmp_path):
    expenses_df = queries.categorize_expenses(
        spark, tiny_data, output_dir=str(tmp_path)
    )
    matched, unmatched = (
        [int(row["row_index"]) for row in read_csv_lines(tmp_path / name)]
        for name in ("rule_matches", "rule_misses")
    )
    assert matched == sorted(matched) and unmatched == sorted(unmatched)
    assert sorted(matched + unmatched) == list(range(expenses_df.count()))
    hit_count = sum(
        int(row["rule_hits"]) for row in read_csv_lines(tmp_path / "rule_summary")
    )
    assert (
        hit_count
        == len(matched)
        == expenses_df.dropna(subset="matched_category").count()
    )


def test_categorization_runs_once_for_result_and_audit_tables(
    spark, tiny_data, monkeypatch
):
    calls = []
    written_reports = {}
    original_categorize = Rulebook.categorize

    def spy_categorize(rule_set, expenses_df):
        calls.append(rule_set)
        return original_categorize(rule_set, expenses_df)

    monkeypatch.setattr(Rulebook, "categorize", spy_categorize)
    monkeypatch.setattr(
        queries, "write_reports", lambda reports, _: written_reports.update(reports)
    )
    expenses_df = queries.categorize_expenses(spark, tiny_data)
    assert len(calls) == 1 and set(written_reports) == {
        "rule_matches",
        "rule_misses",
        "rule_summary",
    }
    assert "Python" not in get_physical_plan(expenses_df) + get_physical_plan(
        written_reports["rule_misses"].lines
    )


def test_coverage_percentage_rounds_half_to_even():
    assert [percentage(1, 32), percentage(3, 32), percentage(107, 4000)] == [
        3.12,
        9.38,
        2.68,
    ]
    assert percentage(0, 0) == 0
