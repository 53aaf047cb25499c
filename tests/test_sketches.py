"""Check that approximate queries stay within their documented error bounds."""

from collections import Counter
from itertools import product
from string import ascii_uppercase

import pytest

from placefill.jobs import summaries
from placefill.queries import locations
from placefill.queries.tables import DIRECTORY, LOCATIONS, Tables
from tests import odd_tables
from tests.brute_force.results import group_by, pc6
from tests.helpers import assert_rows_equal, read_table_rows


@pytest.fixture(scope="module")
def wide_dir(tmp_path_factory):
    """Generate far more distinct postcodes than any sketch can hold, with a few heavy hitters at the end."""
    postcodes = [
        f"{area}{a}{b}"
        for area, a, b in product(range(1000, 1200), ascii_uppercase, ascii_uppercase)
    ]
    raw_postcodes = (
        postcodes[:100_000] + ["9000AA"] * 510 + ["9000 ab"] * 380 + ["9000AC"] * 1110
    )
    tables = {
        LOCATIONS: [
            (i, text, odd_tables.START_TIME.replace(month=1 + i % 3), *[None] * 6)
            for i, text in enumerate(raw_postcodes)
        ],
        DIRECTORY: [
            (i, "a_manege.csv", odd_tables.START_TIME, text, *[None] * 4)
            for i, text in enumerate(postcodes[90_000:])
        ],
    }
    return odd_tables.write(tmp_path_factory.mktemp("wide"), tables)


@pytest.fixture(params=["sample_dir", "odd_dir", "wide_dir", "empty_dir"])
def folder(request):
    return request.getfixturevalue(request.param)


def read_loads_with_key(folder):
    rows = (
        (pc6(row["postcode_laden"]), row["loaded_at"])
        for row in read_table_rows(folder, LOCATIONS)
    )
    return [row for row in rows if row[0]]


def test_distinct_postcode_estimates_are_within_error_bounds(spark, folder):
    loads = read_loads_with_key(folder)
    periods = group_by(
        loads, lambda row: f"{row[1]:%Y-%m}" if row[1] else "unknown"
    ) | group_by(loads, lambda _: "all")
    estimates_df = locations.approx_distinct_postcodes(spark, folder)
    assert_rows_equal(
        estimates_df.drop("postcodes"),
        [(period, len(rows)) for period, rows in periods.items()],
    )
    for period, _, estimate in estimates_df.collect():
        exact_count = len({key for key, _ in periods[period]})
        assert abs(estimate - exact_count) <= max(2, 0.05 * exact_count)


def test_finds_heavy_hitters_in_high_cardinality_data(spark, wide_dir):
    assert_rows_equal(
        locations.approx_heavy_postcodes(spark, wide_dir),
        [("9000AA", 510), ("9000AC", 1110)],
    )


def test_prefilter_has_no_false_negatives_and_few_false_positives(spark, folder):
    known_keys = {key for key, _ in read_loads_with_key(folder)}
    entry_counts = Counter(
        filter(
            None, (pc6(row["postcode"]) for row in read_table_rows(folder, DIRECTORY))
        )
    )
    result_df = locations.approx_key_prefilter(spark, folder)
    assert_rows_equal(result_df.drop("maybe_known"), entry_counts.items())
    candidate_keys = {row.pc6 for row in result_df.filter("maybe_known").collect()}
    assert known_keys & set(entry_counts) <= candidate_keys
    assert len(candidate_keys - known_keys) <= max(
        5, 0.02 * len(set(entry_counts) - known_keys)
    )


def test_stored_prefilter_uses_under_two_bytes_per_postcode(spark, folder, tmp_path):
    report = summaries.build_prefilter(
        spark, Tables(spark, folder).path(LOCATIONS), str(tmp_path)
    ).report
    assert (
        0
        < report["stored_bytes"]
        <= 2 * len({key for key, _ in read_loads_with_key(folder)}) + 1024
    )
