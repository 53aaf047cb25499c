"""Test that jobs produce the same rows and metrics when shuffle output is repeatedly lost, as on executor failure."""

import pytest

from placefill.jobs import enrich
from placefill.queries.tables import DIRECTORY, LOCATIONS, Tables
from tests.helpers import read_table_rows
from tests.test_query_results import check_query_result


@pytest.mark.parametrize(
    "name",
    [
        "enrich_two_sources",
        "crawl_match_export",
        "directory_history",
        "business_clusters",
        "stream_lookup_state",
    ],
)
def test_query_results_are_unaffected_by_shuffle_loss(
    spark, tiny_dir, losing_shuffles, name
):
    assert check_query_result(spark, name, tiny_dir) > 0


def test_task_retries_do_not_double_count_rows(
    spark, tiny_dir, losing_shuffles, tmp_path
):
    paths = map(Tables(spark, tiny_dir).path, (LOCATIONS, DIRECTORY))
    report = enrich.enrich_from_directory(spark, *paths, str(tmp_path)).report
    assert report["rows_written"] == len(read_table_rows(tiny_dir, LOCATIONS))
