"""Boundary tests for the insight queries, using synthetic rows and hand-computed results."""

from datetime import date, timedelta
from itertools import accumulate

import pytest

from spendsift.insights import queries
from tests.helpers import numbered, collect_tuples, write_dataset


def make_transaction(
    day_offset, account="home/checking", description="OAK SHOP", **amounts
):
    posted_date = (date(2024, 1, 1) + timedelta(days=day_offset)).isoformat()
    return {
        "source_dir": account,
        "posted_date": posted_date,
        "description": description,
        **amounts,
    }


@pytest.fixture
def run(spark, tmp_path):
    def run_query(query, rows, *columns):
        data_dir = write_dataset(tmp_path, statement_rows=numbered(rows))
        return sorted(collect_tuples(query(spark, data_dir), *columns))

    return run_query


def test_refunds_match_within_60_days(run):
    rows = [
        make_transaction(0, debit="20"),
        *(make_transaction(day, credit="20") for day in (-1, 0, 60, 61)),
    ]
    rows.append(make_transaction(5, credit="20.01"))
    actual = run(
        queries.match_refunds, rows, "refund_row_id", "expense_row_id", "days_later"
    )
    assert actual == [(3, 1, 0), (4, 1, 60)]


def test_transfers_match_within_three_days_in_same_household(run):
    rows = [make_transaction(0, debit=amount) for amount in ("1", "2", "3", "4", "5")]
    rows += [
        make_transaction(3, "home/card", credit="1"),
        make_transaction(4, "home/card", credit="2"),
    ]
    rows += [
        make_transaction(-1, "home/card", credit="3"),
        make_transaction(0, "other/card", credit="4"),
    ]
    rows.append(make_transaction(0, credit="5"))
    actual = run(
        queries.match_transfers, rows, "expense_row_id", "receipt_row_id", "days_later"
    )
    assert actual == [(1, 6, 3)]


def test_trips_split_on_gaps_longer_than_three_days(run):
    rows = [make_transaction(day, description="HOTEL", debit="10") for day in (0, 3, 7)]
    assert run(
        queries.trip_costs, rows, "first_date", "last_date", "expenses", "spend"
    ) == [
        (date(2024, 1, 1), date(2024, 1, 4), 2, 20),
        (date(2024, 1, 8), date(2024, 1, 8), 1, 10),
    ]


def test_recurring_charges_treat_gaps_of_26_to_35_days_as_monthly(run):
    gaps_by_merchant = {
        "SHORTEST": (26, 26, 26),
        "LONGEST": (35, 35, 35),
        "THREE IN FOUR": (30, 30, 30, 90),
        "TOO SHORT": (25, 30, 30),
        "TOO LONG": (36, 30, 30),
        "TOO FEW": (30, 30),
    }
    rows = [
        make_transaction(day, description=merchant, debit="9")
        for merchant, gaps in gaps_by_merchant.items()
        for day in accumulate(gaps, initial=0)
    ]
    actual = run(queries.recurring_charges, rows, "merchant", "charges")
    assert actual == [("LONGEST", 4), ("SHORTEST", 4), ("THREE IN FOUR", 5)]


def test_unusual_charges_strictly_exceed_upper_fence_even_with_zero_iqr(run):
    cases = {
        "equal quartiles": [5] * 7 + [5.01],
        "on the fence": [1, 2, 3, 3, 3, 4, 4, 10],
        "over the fence": [1, 2, 3, 3, 3, 4, 4, 10.01],
        "too few": [5] * 6 + [900],
    }
    rows = [
        make_transaction(0, account, debit=str(spend))
        for account, spends in cases.items()
        for spend in spends
    ]
    actual = run(
        queries.unusual_charges, rows, "spend", "lower_quartile", "upper_quartile"
    )
    assert actual == [(5.01, 5, 5), (10.01, 2, 4)]


def test_double_charges_match_within_two_days(run):
    rows = [make_transaction(day, debit="7") for day in (0, 2, 5, 5)]
    actual = run(queries.double_charges, rows, "row_id", "earlier_row_id", "days_apart")
    assert actual == [(2, 1, 2), (4, 3, 0)]
