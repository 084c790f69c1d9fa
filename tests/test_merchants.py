"""Test merchant clustering, category propagation and similarity search against brute force.

Also covers payee name extraction.
"""

import random
from collections import Counter, defaultdict

import pytest

from spendsift.merchants import queries
from spendsift.merchants.families import merchant_families
from spendsift.merchants.payees import extract_payees
from spendsift.merchants.similarity import find_similar_merchants
from spendsift.operators import graphs, skew
from tests import by_hand
from tests.helpers import (
    assert_same_rows,
    numbered,
    run_sql_spec,
    statement_rows,
    collect_tuples,
    write_dataset,
)


def generate_random_word(rng, syllables=3):
    return "".join(
        rng.choice("BDFGKLMNPRTVZ") + rng.choice("AEIOU") for _ in range(syllables)
    )


@pytest.fixture(scope="module")
def misspelled_data(tmp_path_factory):
    """Write synthetic merchants with typos, truncations, a 20-typo chain and many similar names."""
    rng = random.Random(3)
    names = [
        "AB",
        "ABCDEFG",
        "ABCDEFGH",
        "ABCDEFGX",
        "ABCDEFG HOTEL",
        "𠀀𠀁 ÉÑ SHOP",
        "𠀀𠀂 ÉÑ SHOP",
    ]
    names += ["HOTEL " + "Q" * 20] + [
        f"HOTEX {'W' * n}{'Q' * (20 - n)}" for n in range(20)
    ]
    long_name = " ".join(generate_random_word(rng) for _ in range(200))
    names += [f"{long_name} HOTEL", f"{long_name} HOTL", long_name[:12]]
    for _ in range(400):
        name = f"THE OLD TOWN {generate_random_word(rng, 4)} {rng.choice(['HOTEL', 'COFFEE', 'SHOP'])}"
        names += [name] * rng.randrange(1, 3)
        for _ in range(rng.randrange(4)):
            pos = rng.randrange(len(name) - 8, len(name))
            name = name[:pos] + rng.choice(["", "X"]) + name[pos + rng.randrange(2) :]
            names.append(name)
    rows = numbered(
        {"description": name, "debit": str(rng.randrange(1, 9))} for name in names
    )
    return write_dataset(tmp_path_factory.mktemp("misspelled"), statement_rows=rows)


@pytest.fixture(params=["small_data", "odd_data", "misspelled_data", "empty_data"])
def data(request, monkeypatch):
    if request.param == "misspelled_data":
        request.getfixturevalue("like_a_cluster")
        monkeypatch.setattr(skew, "MIN_ROWS_PER_SALT", 1)
        monkeypatch.setattr(graphs, "ROWS_PER_CHUNK", 60)
        request.getfixturevalue("settings")(
            {"spark.sql.execution.arrow.maxRecordsPerBatch": "50"}
        )
    return request.getfixturevalue(request.param)


def get_merchant_stats(data_dir):
    """Return each merchant's expense count, spend and most frequent matched category, if any."""
    expense_counts = Counter()
    spend = defaultdict(int)
    category_counts = defaultdict(Counter)
    for row in run_sql_spec(data_dir, "labelled"):
        if merchant := row["merchant"]:
            expense_counts[merchant] += 1
            spend[merchant] += row["spend"]
            if row["matched_category"] is not None:
                category_counts[merchant][row["matched_category"]] += 1
    return (
        expense_counts,
        spend,
        {
            name: max(sorted(counts), key=counts.get)
            for name, counts in category_counts.items()
        },
    )


def test_merchant_families_match_brute_force(spark, data):
    expense_counts, spend, _ = get_merchant_stats(data)
    adjacency = by_hand.build_adjacency(expense_counts)
    expected = {}
    for name in expense_counts:
        if name not in expected:
            members = sorted(set().union(*by_hand.bfs_levels(name, adjacency)))
            family = (
                max(members, key=expense_counts.get),
                len(members),
                sum(map(spend.get, members)),
            )
            expected.update(dict.fromkeys(members, family))
    result_df = queries.merchant_families(spark, data)
    assert_same_rows(result_df, [(name, *family) for name, family in expected.items()])


def test_category_propagation_matches_brute_force(spark, data):
    expense_counts, spend, known = get_merchant_stats(data)
    adjacency = by_hand.build_adjacency(expense_counts)
    expected = []
    for name in expense_counts.keys() - known.keys():
        candidates = (
            (known[min(level & known.keys())], min(level & known.keys()), hops)
            for hops, level in enumerate(by_hand.bfs_levels(name, adjacency))
            if level & known.keys()
        )
        expected.append(
            (name, *next(candidates, [None] * 3), expense_counts[name], spend[name])
        )
    assert_same_rows(queries.spread_categories(spark, data), expected)


def test_very_long_names_are_clustered_in_linear_time(spark):
    name = generate_random_word(random.Random(8), 100_000)
    names = [name, name[:70_000] + name[70_001:], name[:150_000], name[::-1]]
    totals_df = spark.createDataFrame(
        zip(names, [1] * 4, [1] * 4), ["merchant", "expenses", "spend"]
    )
    assert sorted(collect_tuples(merchant_families(totals_df), "family_size")) == [
        (1,),
        (3,),
        (3,),
        (3,),
    ]


def test_find_nearest_origins_handles_component_larger_than_chunk(spark, monkeypatch):
    monkeypatch.setattr(graphs, "ROWS_PER_CHUNK", 3)
    rows = [(node, 0, node + offset) for node in (1, 2, 3, 4, 8) for offset in (0, 1)]
    cliques_df = spark.createDataFrame(rows, ["anchor", "tag", "node"])
    nearest_df = graphs.find_nearest_origins(
        cliques_df, spark.createDataFrame([(1,), (9,)], ["node"])
    )
    assert_same_rows(
        nearest_df, [(n, n - 1, 1) for n in range(1, 6)] + [(8, 1, 9), (9, 0, 9)]
    )


def test_similar_merchant_lookup_precision_and_recall(spark, data):
    expense_counts, _, known = get_merchant_stats(data)
    trigrams = {name: by_hand.trigrams(name) for name in expense_counts}

    def jaccard_similarity(left, right):
        return len(trigrams[left] & trigrams[right]) / max(
            1, len(trigrams[left] | trigrams[right])
        )

    matches = {
        row[0]: row[1:]
        for row in collect_tuples(queries.similar_merchant_lookup(spark, data))
    }
    for name, (matched_name, score, category) in matches.items():
        assert name not in known and category == known[matched_name]
        assert score == jaccard_similarity(name, matched_name) >= 0.7

    unknown = expense_counts.keys() - known.keys()
    best_scores = {
        name: max((jaccard_similarity(name, k) for k in known), default=0)
        for name in unknown
    }
    matchable = [name for name in unknown if best_scores[name] >= 0.7]
    near_best = [
        name
        for name in matchable
        if name in matches and matches[name][1] >= best_scores[name] - 0.1
    ]
    assert len(near_best) >= int(0.95 * len(matchable))


@pytest.mark.parametrize(
    ("known_length", "kept_length"), [(6, 5), (9, 7), (12, 9), (42, 30)]
)
def test_recall_at_similarity_threshold_across_name_lengths(
    spark, known_length, kept_length
):
    rng = random.Random(6)
    letters = [chr(code) for code in range(0x4E00, 0x4F00)]
    known = ["".join(rng.sample(letters, known_length)) for _ in range(500)]
    rows = [(name, "Known") for name in known] + [
        (name[:kept_length], None) for name in known
    ]
    matches_df = find_similar_merchants(
        spark.createDataFrame(rows, "merchant string, category string")
    )
    assert matches_df.count() >= 0.95 * len(known)


def test_payees_are_extracted_from_bank_specific_formats(spark):
    rng = random.Random(4)
    shop_types = ["Bakeshop", "Hardware", "Tea House", "Garage"]
    shops = [
        f"{generate_random_word(rng, 5).title()} {rng.choice(shop_types)}"
        for _ in range(60)
    ]
    towns = {shop: rng.choice(["OAKFIELD", "MILLBROOK", "EASTON"]) for shop in shops}
    formatters = {
        "plain": lambda shop: shop.upper(),
        "prefix": lambda shop: f"POS {shop.upper()} {rng.randrange(10**6, 10**7)}",
        "numbered": lambda shop: f"CHK {shop} #{rng.randrange(99)} {towns[shop]}",
        "padded": lambda shop: f"{shop}   {towns[shop]}".lower(),
        "town": lambda shop: f"PAY*{shop} {towns[shop]} 🛒",
        "narrow": lambda shop: f"POS {shop.upper()}   {towns[shop]}"[:18],
    }
    ground_truth = {
        (account, formatter(shop)): shop
        for account, formatter in formatters.items()
        for shop in shops
    }
    ground_truth["new account", f"POS {shops[0]} {towns[shops[0]]}"] = shops[0]
    ground_truth["plain", "POS"] = "Pos"
    ground_truth["plain", "ELM GARAGE"] = ground_truth[
        "narrow", "POS ELM GARAGE EAS"
    ] = "Elm Garage"
    rows = [
        {"source_dir": account, "description": text} for account, text in ground_truth
    ]
    rows += [{"description": text} for text in (None, "N/A", " ")]

    payees_df = extract_payees(statement_rows(spark, rows))
    expected = [
        (account, " ".join(text.split()), shop)
        for (account, text), shop in ground_truth.items()
    ]
    assert_same_rows(
        payees_df.select("source_dir", "description_clean", "payee"), expected
    )


def test_truncated_names_are_restored_at_any_width(spark):
    rng = random.Random(9)
    shops = [
        " ".join(generate_random_word(rng) for _ in range(num_words)).title()
        for num_words in range(20, 28)
    ]
    widths = (None, 30, 100)
    rows = [
        {"source_dir": str(width), "description": shop[:width]}
        for width in widths
        for shop in shops
    ]
    payees_df = extract_payees(statement_rows(spark, rows))
    assert_same_rows(payees_df.select("payee"), list(zip(shops * len(widths))))


def test_every_description_maps_to_one_payee(spark, data_dir):
    description_counts = Counter(
        (row["source_dir"], row["description_clean"])
        for row in run_sql_spec(data_dir, "typed_rows")
        if row["description_clean"]
    )
    payees = queries.readable_payee_names(spark, data_dir).collect()
    assert sorted(row[:3] for row in payees) == sorted(
        (*key, n) for key, n in description_counts.items()
    )
    assert all(row.payee for row in payees)
