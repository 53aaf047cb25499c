"""Queries that report on enrichment coverage and load volume."""

from pyspark.sql import DataFrame, SparkSession

from placefill.jobs import summaries
from placefill.plans import reports
from placefill.queries.tables import DIRECTORY, LOCATIONS, LOOKUPS, Tables


def source_agreement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report which sources contain each postcode and whether their records agree."""
    tables = Tables(spark, data_dir)
    return reports.source_agreement(tables.entries(), tables.lookups())


def coverage_by_area(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count location rows by name source for each four-digit postcode area."""
    tables = Tables(spark, data_dir)
    return reports.coverage_by_area(tables.loads(), tables.entries(), tables.lookups())


def unmatched_postcodes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return location postcodes missing from both directories, with load statistics."""
    return Tables(spark, data_dir).run(
        summaries.list_unmatched, LOCATIONS, DIRECTORY, LOOKUPS
    )


def province_load_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate loads by province file and month, with subtotals and a grand total."""
    tables = Tables(spark, data_dir)
    return reports.build_load_rollup(tables.loads(), tables.entries())


def top_postcodes_per_province(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top ten matched postcodes by load count for each province file."""
    tables = Tables(spark, data_dir)
    return reports.get_top_postcodes(tables.loads(), tables.entries())
