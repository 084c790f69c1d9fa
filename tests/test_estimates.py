"""Test sampling, sketches and greedy set cover against exact results computed in Python."""

import math
import random
from collections import Counter, defaultdict
from statistics import mean

import pytest

from spendsift.dataset import Dataset
from spendsift.insights.queries import approx_merchant_counts, approx_spend_quantiles
from spendsift.tuning import queries, reviews
from tests.helpers import (
    assert_same_rows,
    numbered,
    run_sql_spec,
    collect_tuples,
    write_dataset,
)


@pytest.fixture(scope="module")
def wordy_data(tmp_path_factory):
    """Write many synthetic merchants in one category, with heavy word overlap and tied counts."""
    rng = random.Random(8)
    words = [f"WORD{first}{second}" for first in "ABCDEFG" for second in "ABCDEFG"]
    rows = numbered(
        {
            "description": " ".join(rng.sample(words, 8)),
            "debit": f"{rng.expovariate(0.02):.2f}",
            "posted_date": f"2024-0{rng.randint(1, 2)}-05",
            "source_dir": f"account {rng.randrange(9000)}",
        }
        for _ in range(20_000)
    )
    return write_dataset(tmp_path_factory.mktemp("wordy"), statement_rows=rows)


@pytest.fixture(
    scope="module", params=["small_data", "odd_data", "wordy_data", "empty_data"]
)
def data(request):
    return request.getfixturevalue(request.param)


@pytest.fixture(scope="module")
def labelled(data):
    return run_sql_spec(data, "labelled")


def group_rows_by(rows, key):
    groups = defaultdict(list)
    for row in rows:
        groups[key(row)].append(row)
    return groups


def test_approx_distinct_counts_are_within_tolerance(spark, data, labelled):
    dated_rows = [row for row in labelled if row["month"]]
    rows_by_group = group_rows_by(
        dated_rows, lambda row: (row["category_group"], row["month"])
    )
    rows_by_group |= group_rows_by(
        dated_rows, lambda row: (row["category_group"], "__ALL__")
    )
    actual = collect_tuples(approx_merchant_counts(spark, data))
    assert sorted(row[:2] for row in actual) == sorted(rows_by_group)
    for group, month, expense_count, *estimates in actual:
        assert expense_count == len(rows_by_group[group, month])
        for column, estimate in zip(("merchant", "source_dir"), estimates):
            distinct_values = {row[column] for row in rows_by_group[group, month]} - {
                None
            }
            assert estimate == pytest.approx(len(distinct_values), rel=0.05, abs=2)


def test_approx_quantiles_are_within_rank_error(spark, data, labelled):
    rows_by_category = group_rows_by(labelled, lambda row: row["category"])
    actual = collect_tuples(approx_spend_quantiles(spark, data))
    assert sorted(row[0] for row in actual) == sorted(rows_by_category)
    for category, count, min_spend, *quantiles, max_spend in actual:
        spends = sorted(float(row["spend"]) for row in rows_by_category[category])
        assert (count, min_spend, max_spend) == (len(spends), spends[0], spends[-1])
        for probability, value in zip((0.5, 0.9, 0.99), quantiles):
            min_rank = math.floor((probability - 0.002) * count)
            max_rank = math.ceil((probability + 0.002) * count)
            assert value in spends[max(min_rank, 1) - 1 : max_rank]


def test_stratified_sample_has_exact_sizes_and_is_unbiased(spark, data, labelled):
    population = group_rows_by(labelled, lambda row: row["category"])
    sample = group_rows_by(
        queries.review_sample(spark, data).collect(), lambda row: row.category
    )
    assert sample.keys() == population.keys()
    for category, sampled_rows in sample.items():
        row_ids = sorted(row["row_id"] for row in population[category])
        ranks = {row_ids.index(row.row_id) for row in sampled_rows}
        assert len(ranks) == len(sampled_rows) == min(50, len(row_ids))
        assert {row.weight for row in sampled_rows} == {
            len(row_ids) / len(sampled_rows)
        }
        assert len(row_ids) <= 200 or 0.3 < mean(ranks) / len(row_ids) < 0.7


def test_sample_depends_on_seed_but_not_partitioning(spark, tiny_data):
    expenses_df = Dataset(spark, tiny_data).labelled.select("row_id", "category")
    baseline, repartitioned, reseeded = (
        set(
            collect_tuples(
                reviews.draw_review_sample(
                    expenses_df.repartition(num_partitions), seed=seed
                )
            )
        )
        for num_partitions, seed in ((1, 7), (5, 7), (1, 8))
    )
    assert baseline == repartitioned != reseeded


def test_keyword_cover_matches_greedy_set_cover(spark, data, labelled):
    unmatched = [
        (
            {word for word in (row["merchant"] or "").split() if len(word) >= 4},
            row["spend"],
        )
        for row in labelled
        if row["matched_category"] is None
    ]
    uncovered, expected = unmatched, []
    while len(expected) < 20 and (
        counts := Counter(word for words, _ in uncovered for word in words)
    ):
        word = max(sorted(counts), key=counts.get)
        spend = sum(spend for words, spend in uncovered if word in words)
        uncovered = [expense for expense in uncovered if word not in expense[0]]
        coverage = (len(unmatched) - len(uncovered)) / len(unmatched)
        expected.append((len(expected) + 1, word, counts[word], spend, coverage))
    assert_same_rows(queries.next_keywords_cover(spark, data), expected)
