"""Queries that profile and summarize the location table."""

from pyspark.sql import DataFrame, SparkSession

from placefill.jobs import summaries
from placefill.plans import locations, sketches
from placefill.queries.tables import DIRECTORY, LOCATIONS, Tables
from placefill.sources.scratch import new_scratch_path


def postcode_classify(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each location's postcode in three normalized formats, with its country."""
    return locations.normalize_postcodes(Tables(spark, data_dir).loads())


def location_key_set(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the valid Dutch location postcodes used to filter the crawl, with their row counts."""
    return locations.aggregate_by_postcode(Tables(spark, data_dir).loads())


def location_blank_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count null, blank and populated values by country and column to show what needs enrichment."""
    return locations.profile_missing_values(Tables(spark, data_dir).locations())


def repeated_loads(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return duplicate location rows, each paired with the row it duplicates."""
    return locations.repeats(Tables(spark, data_dir).loads())


def approx_distinct_postcodes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct postcode counts per month and overall from stored sketches."""
    return Tables(spark, data_dir).run(summaries.sketch_postcodes, LOCATIONS)


def approx_heavy_postcodes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find postcodes that make up at least 0.5% of the rows, where an incorrect match has the most impact."""
    return sketches.find_heavy_hitter_postcodes(Tables(spark, data_dir).loads())


def approx_key_prefilter(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check directory postcodes against a stored Bloom filter of the location postcodes."""
    tables = Tables(spark, data_dir)
    folder = new_scratch_path(spark, "prefilter")
    summaries.build_prefilter(spark, tables.path(LOCATIONS), f"{folder}/filter")
    return summaries.screen_directory(
        spark, tables.path(DIRECTORY), f"{folder}/filter", f"{folder}/screened"
    ).rows
