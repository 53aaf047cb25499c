"""Queries on the member directory: its searches, its pages and the lookup results."""

from pyspark.sql import DataFrame, SparkSession

from placefill.jobs import members as member_jobs
from placefill.plans import members
from placefill.queries.tables import LOCATIONS, LOOKUPS, MEMBER_PAGES, SEARCHES, Tables


def search_outcomes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the outcome for each searched postcode: no results, no clickable result, or the first member link."""
    return members.search_outcomes(Tables(spark, data_dir).searches())


def member_details(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the name, address and phone number from each member page."""
    return members.details(
        Tables(spark, data_dir).current_pages(MEMBER_PAGES).select("url", "html")
    )


def member_lookup_export(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the member that matches each location's postcode, or the reason there is no match."""
    return Tables(spark, data_dir).run(
        member_jobs.look_up_members, LOCATIONS, SEARCHES, MEMBER_PAGES
    )


def lookup_worklist(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the postcodes whose lookup ended in an error, with the cause."""
    return Tables(spark, data_dir).run(
        member_jobs.plan_next_searches, LOCATIONS, SEARCHES, MEMBER_PAGES
    )


def lookup_one_per_postcode(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate lookup hits to one per postcode, with counts of duplicate and conflicting hits."""
    return Tables(spark, data_dir).run(member_jobs.check_lookups, LOOKUPS)


def overlooked_members(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find members with a searched postcode that the lookup misses because they are not the first result."""
    tables = Tables(spark, data_dir)
    return members.overlooked_members(tables.searches(), tables.fetches(MEMBER_PAGES))
