"""Tests for streaming jobs with out-of-order input, failures and restarts."""

import random
from datetime import timedelta

import pytest
from pyspark.errors import StreamingQueryException

from placefill.queries import sql, streams
from placefill.queries.tables import (
    DIRECTORY,
    LOCATIONS,
    LOOKUPS,
    MEMBER_PAGES,
    PAGES,
    SEARCHES,
    Tables,
)
from placefill.streaming import fetches, locations, members
from placefill.streaming.backfill import stage_stream_files
from placefill.streaming.runner import Pace
from tests.brute_force.results import BruteForceReference, pc6
from tests.helpers import (
    assert_rows_equal,
    connect_duckdb,
    stop_at_commit,
    read_table_rows,
)
from tests.odd_tables import MEMBER_ORIGIN, START_TIME, write_table

ONE_FILE_PER_BATCH = Pace(files_per_batch=1)
JOBS = {
    "stream_enrich_locations": (
        locations.enrich_arriving_locations,
        LOCATIONS,
        [DIRECTORY, LOOKUPS],
        "enriched",
    ),
    "stream_company_records": (
        fetches.track_company_records,
        PAGES,
        [LOCATIONS],
        "records",
    ),
    "stream_fetch_health": (fetches.track_fetch_health, PAGES, [], "hours"),
    "stream_lookup_state": (members.track_lookup_state, LOOKUPS, [], "postcodes"),
    "stream_new_postcodes": (
        locations.queue_new_postcodes,
        LOCATIONS,
        [LOOKUPS],
        "queue",
    ),
}


def shuffle_and_split_table(folder, table, num_splits=3):
    rows = [tuple(row.values()) for row in read_table_rows(folder, table)]
    random.Random(table).shuffle(rows)
    return [rows[i::num_splits] for i in range(num_splits)]


def remove_last_checkpoint_commit(store_path):
    """Simulate a crash after a batch is written but before Spark commits it to the checkpoint."""
    commits_dir = store_path / "checkpoint" / "commits"
    last_batch_id = max(
        int(file.name) for file in commits_dir.iterdir() if file.name.isdigit()
    )
    for file in (
        commits_dir / str(last_batch_id),
        commits_dir / f".{last_batch_id}.crc",
    ):
        file.unlink(missing_ok=True)


def check_stream_result(name, df, folder):
    if name == "stream_new_postcodes":
        key_by_row_id = {
            row["row_id"]: pc6(row["postcode_laden"])
            for row in read_table_rows(folder, LOCATIONS)
        }
        resolved_keys = {
            pc6(row["postcode"])
            for row in read_table_rows(folder, LOOKUPS)
            if row["naam_manege"] != "Fout"
        }
        assert_rows_equal(
            df.select("pc6"),
            [(key,) for key in set(key_by_row_id.values()) - resolved_keys - {None}],
        )
        assert all(key_by_row_id[row.row_id] == row.pc6 for row in df.collect())
    elif name in sql.names():
        assert_rows_equal(
            df, connect_duckdb(folder).execute(sql.render_statement(name)).fetchall()
        )
    else:
        assert_rows_equal(df, getattr(BruteForceReference(folder), name)())
    assert not df.isEmpty()


@pytest.mark.parametrize("name", JOBS)
def test_exactly_once_output_across_failures_and_restarts(
    spark, odd_dir, tmp_path, name
):
    job, source_table, static_tables, sink_table = JOBS[name]
    input_dir = tmp_path / "arriving"
    store_path = tmp_path / "store"
    first, second, third = shuffle_and_split_table(odd_dir, source_table)

    def run_job():
        return job(
            spark,
            str(input_dir),
            *map(Tables(spark, odd_dir).path, static_tables),
            str(store_path),
            ONE_FILE_PER_BATCH,
        )

    write_table(input_dir / "1.parquet", source_table, first)
    write_table(input_dir / "2.parquet", source_table, second)
    with stop_at_commit(sink_table, 2), pytest.raises(
        StreamingQueryException, match="stopped for the test"
    ):
        run_job()
    run_job()
    remove_last_checkpoint_commit(store_path)
    write_table(input_dir / "3.parquet", source_table, third)
    check_stream_result(name, run_job().rows, odd_dir)


@pytest.mark.parametrize("name", JOBS)
def test_stream_without_input_returns_empty_table(spark, odd_dir, tmp_path, name):
    job, _, static_tables, _ = JOBS[name]
    (tmp_path / "arriving").mkdir()
    paths = map(Tables(spark, odd_dir).path, static_tables)
    assert job(
        spark, str(tmp_path / "arriving"), *paths, str(tmp_path / "store")
    ).rows.isEmpty()


def test_stream_join_recovers_from_restarts_regardless_of_arrival_order(
    spark, odd_dir, tmp_path
):
    folders = [str(tmp_path / table) for table in (SEARCHES, MEMBER_PAGES)]
    for part in range(3):
        for table in (SEARCHES, MEMBER_PAGES):
            write_table(
                tmp_path / table / f"{part}.parquet",
                table,
                shuffle_and_split_table(odd_dir, table)[part],
            )
        if part == 2:
            remove_last_checkpoint_commit(tmp_path / "store")
        result = members.pair_searches_with_members(
            spark, *folders, str(tmp_path / "store"), ONE_FILE_PER_BATCH
        )
    check_stream_result("stream_search_member_join", result.rows, odd_dir)


@pytest.mark.parametrize("max_lateness", ["", "1 day"])
def test_stream_join_matches_fetches_up_to_ten_minutes_after_search(
    spark, tmp_path, max_lateness
):
    searched_at = START_TIME + timedelta(minutes=7)
    epsilon = timedelta(microseconds=1)
    window = timedelta(minutes=10)
    delays = [-epsilon, timedelta(0), window, window + epsilon]
    pages = [
        (i, f"{MEMBER_ORIGIN}/fnrs-bedrijven/a", searched_at + delay, 200, "")
        for i, delay in enumerate(delays)
    ]
    write_table(
        tmp_path / "s" / "1.parquet",
        SEARCHES,
        [(1, "1000AA", searched_at, "<a href=/fnrs-bedrijven/a>")] * 2,
    )
    write_table(tmp_path / "p" / "1.parquet", MEMBER_PAGES, pages * 2)
    folders = (str(tmp_path / name) for name in ("s", "p", "store"))
    joined_df = members.pair_searches_with_members(
        spark, *folders, max_lateness=max_lateness
    ).rows
    assert_rows_equal(joined_df.select("fetch_id", "agrees"), [(1, False), (2, False)])


def test_queues_new_postcodes_from_sample_tables(spark, sample_dir):
    check_stream_result(
        "stream_new_postcodes",
        streams.stream_new_postcodes(spark, sample_dir),
        sample_dir,
    )


def test_backfill_runs_multiple_batches_and_restores_session_config(
    spark, tiny_dir, tmp_path
):
    original_conf = spark.conf.getAll
    [input_dir], trigger_config = stage_stream_files(
        spark, Tables(spark, tiny_dir).path(LOOKUPS)
    )
    assert (
        members.track_lookup_state(
            spark, input_dir, str(tmp_path), trigger_config
        ).report["last_batch"]
        >= 2
    )
    assert "RocksDB" in (tmp_path / "checkpoint" / "offsets" / "0").read_text()
    assert spark.conf.getAll == original_conf
