"""Resolve location postcodes against the stored searches and pages of the member directory."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count, count_if

from placefill.jobs.result import JobResult, finish_job
from placefill.operators.lookup import Lookup
from placefill.plans import lookups as lookup_plans
from placefill.plans import members
from placefill.settings import MEMBER_SITE, Site
from placefill.sources import inputs, outputs
from placefill.sources.scratch import materialize, materialize_measured


def look_up_members(
    spark: SparkSession,
    locations: str,
    searches: str,
    member_pages: str,
    output: str,
    site: Site = MEMBER_SITE,
) -> JobResult:
    """Write the lookup file, in input order, with the member at each location's postcode or the reason for no match.

    A missing or unparseable search or page marks the affected rows as errors without failing the job.
    """
    lookup_rows = members.build_lookup_rows(
        *_load_requests_and_results(spark, locations, searches, member_pages, site)
    )
    output_rows = lookup_rows.orderBy("row_id").withColumnRenamed("phone", "contact")
    return finish_job(
        "look_up_members",
        lookup_rows,
        postcodes_searched=outputs.write_directory_csv(output_rows, output, bom=True),
    )


def plan_next_searches(
    spark: SparkSession,
    locations: str,
    searches: str,
    member_pages: str,
    output: str,
    site: Site = MEMBER_SITE,
) -> JobResult:
    """Write one row per postcode whose lookup failed, with the cause of the error.

    The output is semicolon-delimited CSV with the postcode in the second column, so the lookup job can read it
    as its locations input.
    """
    pending = materialize(
        members.worklist(
            *_load_requests_and_results(spark, locations, searches, member_pages, site)
        )
    )
    output_rows = pending.select(
        "first_row_id", "postcode", "cause", "member_url", "location_rows"
    )
    return finish_job(
        "plan_next_searches",
        pending,
        postcodes_to_search=outputs.write_csv(output_rows, output, ";"),
    )


def check_lookups(spark: SparkSession, lookups: str, output: str) -> JobResult:
    """Deduplicate lookup hits by postcode, and write the postcodes with duplicate or conflicting hits."""
    hits, report = materialize_measured(
        lookup_plans.one_per_postcode(inputs.read_lookups(spark, lookups)),
        postcodes=count("*"),
        conflicting_postcodes=count_if(col("versions") > 1),
    )
    duplicate_count = outputs.write_csv(hits.filter(col("hits") > 1), output)
    return finish_job(
        "check_lookups", hits, repeated_postcodes=duplicate_count, **report
    )


def _load_requests_and_results(
    spark: SparkSession, locations: str, searches: str, member_pages: str, site: Site
) -> tuple[DataFrame, Lookup]:
    requests = members.get_postcodes_to_search(
        inputs.read_locations(spark, locations, numbered=True)
    )
    fetches = inputs.read_pages(spark, member_pages, inputs.MEMBER_LOG)
    return requests, members.build_answer_lookup(
        inputs.read_searches(spark, searches), fetches, site
    )
