"""Tests for incrementally updated tables and scratch storage."""

from datetime import UTC, datetime
from pathlib import Path
from types import SimpleNamespace
from unittest.mock import patch

import pytest
from pyspark.errors import SparkRuntimeException
from pyspark.sql import functions as F
from pyspark.sql.functions import expr, lit

from placefill.errors import OutputError
from placefill.jobs import incremental
from placefill.queries import sql
from placefill.queries.tables import DIRECTORY, LOCATIONS, Tables
from placefill.session import configured
from placefill.sources import scratch
from placefill.sources.filesystem import HadoopPath
from placefill.sources.stored_tables import AppendTable, KeyedTable
from tests.helpers import assert_rows_equal, connect_duckdb, stop_at_commit


def run_reference_sql(folder, name):
    return connect_duckdb(folder).execute(sql.render_statement(name)).fetchall()


def test_upsert_keeps_latest_rows_before_and_after_compaction(spark, tmp_path):
    table = KeyedTable(spark, str(tmp_path), "id", compact_after=2)
    expected = {}
    for batch in range(6):
        table.upsert(
            spark.range(batch * 2, batch * 2 + 5).withColumn("a.b", lit(batch))
        )
        expected |= dict.fromkeys(range(batch * 2, batch * 2 + 5), batch)
        assert_rows_equal(
            KeyedTable(spark, str(tmp_path), "id").read(), expected.items()
        )
    unused_folders = {Path(folder).name for folder in table.unused_folders()}
    assert unused_folders
    assert not unused_folders & {
        Path(file).parents[1].name for file in table.read().inputFiles()
    }


def test_small_batch_reads_and_rewrites_only_affected_partition(spark, tmp_path):
    table = KeyedTable(
        spark, str(tmp_path), "id", partition=expr("id div 10"), compact_after=1
    )
    table.upsert(spark.range(40).withColumn("batch", lit(0)))
    initial_files = set(tmp_path.rglob("*.parquet"))
    for batch in range(1, 5):
        table.upsert(spark.range(20, 20 + batch).withColumn("batch", lit(batch)))
    assert {
        file.parent.name for file in set(tmp_path.rglob("*.parquet")) - initial_files
    } == {"_part=2"}
    assert {
        Path(file).parent.name
        for file in table.read_around(spark.range(25, 26)).inputFiles()
    } == {"_part=2"}
    assert table.read_around(spark.range(99, 100)).isEmpty()
    assert_rows_equal(
        table.read(), [(key, 4 if 20 <= key < 24 else 0) for key in range(40)]
    )


def test_opening_table_does_not_scan_all_commits(spark, tmp_path):
    writer = AppendTable(spark, str(tmp_path))
    for batch_id in range(37):
        writer.append(spark.range(batch_id, batch_id + 1, numPartitions=1), batch_id)
    with patch.object(
        HadoopPath, "__init__", autospec=True, side_effect=HadoopPath.__init__
    ) as path_init_spy:
        df = AppendTable(spark, str(tmp_path)).read()
    assert path_init_spy.call_count < 20
    assert_rows_equal(df, [(batch_id,) for batch_id in range(37)])


def test_failed_write_leaves_table_unchanged(spark, tmp_path):
    table = KeyedTable(spark, str(tmp_path), "id")
    table.upsert(spark.range(2))
    with pytest.raises(SparkRuntimeException):
        table.upsert(spark.range(100).filter("id < 99 OR raise_error('lost') IS NULL"))
    assert_rows_equal(table.read(), [(0,), (1,)])


def test_append_is_idempotent_per_batch_id(spark, tmp_path):
    for batch_id in (0, 1, 1, 0, 2):
        AppendTable(spark, str(tmp_path)).append(
            spark.range(batch_id, batch_id + 1), batch_id
        )
    assert_rows_equal(AppendTable(spark, str(tmp_path)).read(), [(0,), (1,), (2,)])


def test_merge_handles_late_duplicate_and_overlapping_batches(spark, odd_dir, tmp_path):
    entries_df = Tables(spark, odd_dir).entries()
    store = incremental.BusinessStore(spark, str(tmp_path))
    batches = [(150, 200), (0, 40), (0, 40), (20, 170), (30, 199)]
    assert [store.merge(entries_df, *id_range) for id_range in batches] == [
        True,
        True,
        False,
        True,
        False,
    ]
    assert_rows_equal(
        store.businesses.read(), run_reference_sql(odd_dir, "directory_upsert")
    )
    assert_rows_equal(
        store.quarantine.read().select("entry_id"),
        entries_df.filter("pc6 IS NULL").select("entry_id").collect(),
    )


def test_interrupted_upsert_leaves_table_readable_and_resumes_at_failed_batch(
    spark, odd_dir, tmp_path
):
    entries_path = Tables(spark, odd_dir).path(DIRECTORY)
    store_path = str(tmp_path)
    with stop_at_commit("businesses", 2), pytest.raises(OSError, match="stopped"):
        incremental.upsert_directory(spark, entries_path, store_path)
    max_entry_id = (
        incremental.BusinessStore(spark, store_path)
        .businesses.read()
        .agg(F.max("entry_id"))
        .first()[0]
    )
    assert 0 < max_entry_id < 70

    result = incremental.upsert_directory(spark, entries_path, store_path)
    assert result.report == {"batches_merged": 2, "batches_skipped": 1}
    assert_rows_equal(result.rows, run_reference_sql(odd_dir, "directory_upsert"))


@pytest.mark.parametrize("stopped_in", ["locations", "winners"])
def test_resumed_refresh_matches_full_enrichment_and_is_idempotent(
    spark, tiny_dir, tmp_path, stopped_in
):
    tables = Tables(spark, tiny_dir)
    store = incremental.EnrichedStore(spark, str(tmp_path))

    def refresh():
        cutoff = datetime(2024, 10, 1, tzinfo=UTC)
        return incremental.refresh_enriched(
            spark, tables.path(LOCATIONS), tables.path(DIRECTORY), str(tmp_path), cutoff
        )

    with stop_at_commit(stopped_in, 2), pytest.raises(OSError, match="stopped"):
        refresh()
    assert_rows_equal(refresh().rows, run_reference_sql(tiny_dir, "enrich_refresh"))
    assert_rows_equal(
        store.locations.read(), run_reference_sql(tiny_dir, "directory_enrich_export")
    )

    version = store.locations.version
    assert refresh().report == {"rows_changed": 0}
    assert store.locations.version == version


def test_temporary_tables_cleans_up_only_tables_created_in_scope(spark):
    def check_files_exist(df):
        return [Path(file.removeprefix("file:")).exists() for file in df.inputFiles()]

    outer_df = scratch.materialize(spark.range(3))
    with scratch.temporary_tables(spark):
        scoped_df = scratch.materialize(spark.range(3))
        assert all(check_files_exist(scoped_df))
    assert not any(check_files_exist(scoped_df))
    assert all(check_files_exist(outer_df))


def test_scratch_path_uses_configured_checkpoint_dir(spark, tmp_path):
    with configured(
        spark, {"spark.sql.legacy.setCommandRejectsSparkCoreConfs": "false"}
    ):
        with configured(spark, {"spark.checkpoint.dir": str(tmp_path)}):
            assert scratch.new_scratch_path(spark, "x").startswith(str(tmp_path))


def test_cluster_without_checkpoint_dir_raises_output_error():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(OutputError, match="spark.checkpoint.dir"):
        scratch.new_scratch_path(SimpleNamespace(conf={}, sparkContext=context), "x")


def test_local_session_without_checkpoint_dir_uses_temp_dir():
    context = SimpleNamespace(
        master="local[2]", applicationId="app", getCheckpointDir=lambda: None
    )
    first, second = (
        Path(
            scratch.new_scratch_path(
                SimpleNamespace(conf={}, sparkContext=context), "x"
            )
        )
        for _ in range(2)
    )
    assert first != second
    assert first.parent == second.parent
    assert first.parents[1].is_dir()
