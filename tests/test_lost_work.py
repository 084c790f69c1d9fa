"""Test that results are unchanged when shuffle output is lost mid-job, as on executor failure."""

import pytest

from spendsift.catalog import all_queries
from tests.helpers import assert_same_rows, losing_shuffle_output

# These queries assign row numbers or IDs, which must be deterministic when a stage is recomputed.
QUERIES = [
    "expense_rows",
    "group_detail_tables",
    "merchant_families",
    "similar_merchant_lookup",
]


@pytest.mark.usefixtures("like_a_cluster")
@pytest.mark.parametrize("name", QUERIES)
def test_query_recovers_from_lost_shuffle_output(spark, tiny_data, name):
    query = all_queries()[name]
    expected = query(spark, tiny_data).toArrow()
    with losing_shuffle_output(spark):
        actual = query(spark, tiny_data).toArrow()
    assert_same_rows(actual, expected)
