"""Compare every exact query with its reference SQL or a brute-force implementation."""

import re
from concurrent.futures import ThreadPoolExecutor
from functools import cache
from unittest.mock import patch

import pytest
from pyspark.sql import DataFrameWriter

from placefill.errors import InputError
from placefill.queries import sql
from placefill.queries.catalog import all_queries
from placefill.session import configured
from tests.brute_force.results import BruteForceReference
from tests.helpers import (
    LARGE_DATA_CONF,
    assert_rows_equal,
    connect_duckdb,
    physical_plan,
)
from tests.result_shapes import RESULT_SCHEMAS, assert_schema_and_unique_key

QUERIES = all_queries()
EXACT_QUERY_NAMES = sorted(
    name
    for name in QUERIES
    if name in sql.names() or hasattr(BruteForceReference, name)
)

# Run the edge-case dataset through the query plans used for large tables.
SETTINGS_BY_DATASET = {"sample_dir": {}, "odd_dir": LARGE_DATA_CONF, "empty_dir": {}}
CASES = [
    (dataset, name) for dataset in SETTINGS_BY_DATASET for name in EXACT_QUERY_NAMES
]
CASES.remove(("empty_dir", "inbox_enrich_export"))

brute_force = cache(BruteForceReference)


def assert_scalable_plan(df):
    assert not re.search(
        "CartesianProduct|NestedLoopJoin|BatchEvalPython", physical_plan(df)
    )


def check_query_result(spark, name, folder):
    """Check a query against its reference result for the tables in `folder` and return the row count."""
    actual_df = QUERIES[name](spark, folder)
    if name in sql.names():
        cursor = connect_duckdb(folder).execute(sql.render_statement(name))
        assert actual_df.columns == [column[0] for column in cursor.description]
        expected = cursor.fetchall()
    else:
        expected = list(getattr(brute_force(folder), name)())
    assert_rows_equal(actual_df, expected)
    assert_scalable_plan(actual_df)
    assert_schema_and_unique_key(name, actual_df, expected)
    return len(expected)


@pytest.fixture(scope="module")
def checks(request, spark):
    """Run the selected cases concurrently in separate sessions, since a single case leaves most cores idle."""

    def run_case(tables, name, folder):
        session = spark.newSession()
        with configured(session, SETTINGS_BY_DATASET[tables]):
            return check_query_result(session, name, folder)

    def init_with_plan_check(writer, df, original_init=DataFrameWriter.__init__):
        """Assert that every DataFrame a query materializes or exports also has a scalable plan."""
        assert_scalable_plan(df)
        original_init(writer, df)

    selected_cases = (
        item.callspec.params
        for item in request.session.items
        if "checks" in item.fixturenames
    )
    pool = ThreadPoolExecutor(5)
    with patch.object(DataFrameWriter, "__init__", init_with_plan_check):
        yield {
            (case["tables"], case["name"]): pool.submit(
                run_case, **case, folder=request.getfixturevalue(case["tables"])
            )
            for case in selected_cases
        }
        pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize(("tables", "name"), CASES)
def test_query_matches_reference(checks, tables, name):
    row_count = checks[tables, name].result()
    assert row_count > 0 or tables == "empty_dir"


@pytest.mark.parametrize("name", sorted(set(RESULT_SCHEMAS) - set(EXACT_QUERY_NAMES)))
def test_inexact_query_has_expected_schema_and_unique_key(spark, tiny_dir, name):
    result_df = QUERIES[name](spark, tiny_dir)
    assert_schema_and_unique_key(name, result_df, result_df.collect())


def test_enriching_empty_inbox_raises_input_error(spark, empty_dir):
    with pytest.raises(InputError, match="No directory file"):
        QUERIES["inbox_enrich_export"](spark, empty_dir)
