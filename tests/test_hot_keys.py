"""Test that results stay correct and partitions stay balanced under key skew."""

import random

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc, row_number, spark_partition_id, when

from spendsift.catalog import all_queries
from spendsift.operators import graphs, skew
from spendsift.operators.expenses import find_expenses
from spendsift.operators.graphs import connected_components
from spendsift.operators.ordering import SortedRows, number_rows, with_previous
from spendsift.sql_specs import load_sql_spec
from tests import by_hand
from tests.helpers import assert_same_rows, run_sql, collect_tuples

SALTED_QUERIES = [
    "discover_files",
    "double_charges",
    "doubtful_sign_votes",
    "drop_overlap_repeats",
    "duplicate_statement_files",
    "expense_rows",
    "group_detail_tables",
    "match_refunds",
    "match_transfers",
    "per_folder_reports",
    "reexport_changes",
    "refresh_monthly_totals",
    "rule_label_agreement",
    "statement_overlap_groups",
    "stream_expense_ledger",
    "stream_monthly_totals",
    "unusual_charges",
    "upsert_reexports",
]

pytestmark = pytest.mark.usefixtures("like_a_cluster")


@pytest.fixture
def lopsided(spark):
    """Return 60,000 skewed rows: a third share one hot key and some have a null key."""
    key = when(col("id") % 3 == 0, 0).when(col("id") % 100 > 1, col("id") % 5000)
    return spark.range(60_000).withColumn("key", key)


def get_max_partition_share(df):
    sizes = [size for _, size in df.groupBy(spark_partition_id()).count().collect()]
    return max(sizes) / sum(sizes)


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_salted_join_matches_unsalted_join(spark, lopsided, how):
    lookup_df = spark.range(0, 5000, 2).selectExpr("int(id) AS key", "id * 7 AS value")
    salted_df = skew.salted_join(lopsided, lookup_df, ["key"], ["id"], how)
    assert_same_rows(salted_df, lopsided.join(lookup_df, "key", how))


def test_salted_join_distributes_hot_key_across_partitions(spark, lopsided):
    lookup_df = spark.range(5000).toDF("key")
    assert get_max_partition_share(lopsided.join(lookup_df, "key")) > 1 / 3
    assert (
        get_max_partition_share(skew.salted_join(lopsided, lookup_df, ["key"], ["id"]))
        < 1 / 4
    )


def test_salted_join_rejects_full_join_that_would_duplicate_unmatched_rows(lopsided):
    with pytest.raises(ValueError, match="full"):
        skew.salted_join(lopsided, lopsided, ["key"], ["id"], "full")


def test_large_statement_is_distributed_across_partitions(spark):
    df = spark.range(600_000).selectExpr(
        "if(id % 3 = 0, 'huge', string(id div 30)) AS source_dir",
        "'all.csv' AS source_file",
        "id div 3 AS source_row",
        "'-1' AS amount",
        *(f"string(NULL) AS {column}" for column in ("description", "debit", "credit")),
    )
    assert get_max_partition_share(find_expenses(df)) < 1 / 4


@pytest.mark.parametrize("within", [[], ["key"]])
def test_row_numbers_and_running_totals_match_window_functions(lopsided, within):
    window = Window.partitionBy(*within).orderBy(desc("id"))
    numbered_df = number_rows(lopsided, [desc("id")], within)
    assert_same_rows(numbered_df, lopsided.select(row_number().over(window), "*"))
    totals_df = SortedRows(lopsided, [desc("id")], within).with_total_before(
        "id", "before"
    )
    assert_same_rows(
        totals_df, lopsided.select("*", F.sum("id").over(window) - col("id"))
    )


def test_with_previous_matches_window_lag(lopsided):
    result_df = with_previous(lopsided, ["id"], ["id"], ["key"]).select(
        "id", "previous.id"
    )
    lag = F.lag("id").over(Window.partitionBy("key").orderBy("id"))
    assert_same_rows(result_df.toDF("id", "before"), lopsided.select("id", lag))


def test_connected_components_on_chain_star_and_random_graphs(
    spark, settings, monkeypatch
):
    settings({"spark.sql.execution.arrow.maxRecordsPerBatch": "300"})
    monkeypatch.setattr(graphs, "ROWS_PER_CHUNK", 500)
    rng = random.Random(5)
    nodes = rng.sample(range(10**6), 9000)
    chain = nodes[:3000]
    star = nodes[3000:6000]
    random_nodes = nodes[6000:]
    edges = [*zip(chain, chain[1:]), *((max(star), leaf) for leaf in star)]
    edges += [(-i, -i - 1) for i in range(1, 3000)]
    edges += [tuple(rng.sample(random_nodes, 2)) for _ in range(1400)]
    adjacency = {}
    for src, dst in edges:
        adjacency.setdefault(src, set()).add(dst)
        adjacency.setdefault(dst, set()).add(src)
    expected = {}
    for node in sorted(adjacency):
        if node not in expected:
            expected.update(
                dict.fromkeys(set().union(*by_hand.bfs_levels(node, adjacency)), node)
            )

    edges_df = spark.createDataFrame(
        rng.sample(edges, len(edges)), "a bigint, b bigint"
    )
    assert sorted(collect_tuples(connected_components(edges_df))) == sorted(
        expected.items()
    )


@pytest.mark.parametrize("name", SALTED_QUERIES)
def test_query_matches_sql_spec_when_keys_are_salted(
    spark, odd_data, monkeypatch, name
):
    monkeypatch.setattr(skew, "MIN_ROWS_PER_SALT", 1)
    monkeypatch.setattr(skew, "CROWDING", 1)
    assert_same_rows(
        all_queries()[name](spark, odd_data), run_sql(odd_data, load_sql_spec(name))
    )
