"""Queries that replay stored tables through the streaming jobs in micro-batches and return the final table."""

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession

from placefill.jobs.result import JobResult
from placefill.queries.tables import (
    DIRECTORY,
    LOCATIONS,
    LOOKUPS,
    MEMBER_PAGES,
    PAGES,
    SEARCHES,
    Tables,
)
from placefill.sources.scratch import new_scratch_path
from placefill.streaming import fetches, locations, members
from placefill.streaming.backfill import stage_stream_files


def stream_enrich_locations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Enrich location rows as they arrive and append them to the output."""
    return _backfill(
        Tables(spark, data_dir),
        locations.enrich_arriving_locations,
        [LOCATIONS],
        [DIRECTORY, LOOKUPS],
    )


def stream_new_postcodes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Queue newly seen postcodes that have no lookup result yet."""
    return _backfill(
        Tables(spark, data_dir), locations.queue_new_postcodes, [LOCATIONS], [LOOKUPS]
    )


def stream_company_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Maintain the latest business record per URL as pages are fetched."""
    return _backfill(
        Tables(spark, data_dir), fetches.track_company_records, [PAGES], [LOCATIONS]
    )


def stream_fetch_health(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count fetches per hour by outcome: successful, page gone, throttled or failed."""
    return _backfill(Tables(spark, data_dir), fetches.track_fetch_health, [PAGES])


def stream_lookup_state(spark: SparkSession, data_dir: str) -> DataFrame:
    """Track each postcode's current lookup state. An error never overwrites an existing result."""
    return _backfill(Tables(spark, data_dir), members.track_lookup_state, [LOOKUPS])


def stream_search_member_join(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join searches to the member pages fetched shortly after them and flag whether the postcodes match."""
    return _backfill(
        Tables(spark, data_dir),
        members.pair_searches_with_members,
        [SEARCHES, MEMBER_PAGES],
    )


def _backfill(
    tables: Tables,
    job: Callable[..., JobResult],
    stream_tables: Sequence[str],
    static_tables: Sequence[str] = (),
) -> DataFrame:
    source_dirs, rate_limit = stage_stream_files(
        tables.spark, *map(tables.path, stream_tables)
    )
    return job(
        tables.spark,
        *source_dirs,
        *map(tables.path, static_tables),
        new_scratch_path(tables.spark, job.__name__),
        rate_limit
    ).rows
