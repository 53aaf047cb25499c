"""Queries that enrich location rows with directory and lookup values."""

from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession

from placefill.jobs import end_to_end, enrich, incremental
from placefill.plans import enrichment
from placefill.queries.tables import (
    DIRECTORY,
    LOCATIONS,
    LOOKUPS,
    MEMBER_PAGES,
    PAGES,
    RUNS,
    SEARCHES,
    SPELLINGS,
    Tables,
)
from placefill.sources.scratch import new_scratch_path

REFRESH_CUT_OFF = datetime(2024, 10, 1, tzinfo=UTC)


def directory_enrich_export(spark: SparkSession, data_dir: str) -> DataFrame:
    """Enrich each location row with the directory business that matches its postcode."""
    return Tables(spark, data_dir).run(
        enrich.enrich_from_directory, LOCATIONS, DIRECTORY
    )


def fill_blanks_export(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fill the blank fields of each location row from the lookup results."""
    return Tables(spark, data_dir).run(enrich.fill_from_lookups, LOCATIONS, LOOKUPS)


def enrich_two_sources(spark: SparkSession, data_dir: str) -> DataFrame:
    """Coalesce each location's values in priority order: user-entered, directory, then lookup."""
    return Tables(spark, data_dir).run(
        enrich.enrich_from_both, LOCATIONS, DIRECTORY, LOOKUPS
    )


def enrich_end_to_end(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build both directories from the stored pages and use them to enrich every location."""
    inputs = (LOCATIONS, PAGES, RUNS, SPELLINGS, SEARCHES, MEMBER_PAGES)
    return Tables(spark, data_dir).run(
        end_to_end.enrich_end_to_end, *inputs, output=new_scratch_path(spark, "final")
    )


def enrich_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """For each load with a user-entered number, check whether the business matched by postcode has that number."""
    return Tables(spark, data_dir).run(enrich.audit_enrichment, LOCATIONS, DIRECTORY)


def enrich_as_of(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join each load to its directory business as of the load time."""
    tables = Tables(spark, data_dir)
    return enrichment.join_directory_as_of(tables.loads(), tables.entries())


def enrich_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the enriched rows that change when exports from the cut-off onwards are applied."""
    return Tables(spark, data_dir).run(
        incremental.refresh_enriched, LOCATIONS, DIRECTORY, cut_off=REFRESH_CUT_OFF
    )
