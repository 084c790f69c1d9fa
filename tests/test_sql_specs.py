"""Test that every query with a SQL spec returns the same result as that spec."""

from concurrent.futures import ThreadPoolExecutor

import pyarrow as pa
import pytest

from spendsift.catalog import all_queries
from spendsift.sql_specs import has_sql_spec, load_sql_spec
from tests.helpers import assert_same_rows, run_sql

QUERIES = {name: query for name, query in all_queries().items() if has_sql_spec(name)}


@pytest.fixture(scope="module", params=["small_data", "odd_data", "empty_data"])
def outcomes(request, spark):
    """Return a future holding the Spark and SQL spec results for each selected query.

    Small jobs spend most of their time waiting, so several run concurrently.
    """
    data_dir = request.getfixturevalue(request.param)
    test_items = (
        item for item in request.session.items if item.module is request.module
    )
    selected_names = {item.callspec.params["name"] for item in test_items}

    def run_query_and_spec(name):
        return QUERIES[name](spark, data_dir).toArrow(), run_sql(
            data_dir, load_sql_spec(name)
        )

    with ThreadPoolExecutor(max_workers=6) as pool:
        return {
            name: pool.submit(run_query_and_spec, name)
            for name in QUERIES
            if name in selected_names
        }


def get_column_types(table):
    return [
        (field.name, "timestamp" if pa.types.is_timestamp(field.type) else field.type)
        for field in table.schema
    ]


@pytest.mark.parametrize("name", QUERIES)
def test_query_matches_sql_spec(outcomes, name):
    actual, expected = outcomes[name].result()
    assert get_column_types(actual) == get_column_types(expected)
    assert_same_rows(actual, expected)
