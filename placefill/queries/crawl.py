"""Queries that follow the links between the stored pages of the business directory."""

from pyspark.sql import DataFrame, SparkSession

from placefill.jobs import crawl as crawl_jobs
from placefill.plans import crawl as crawl_plans
from placefill.plans import crawl_audit, crawl_exports
from placefill.plans.locations import build_postcode_lookup
from placefill.queries.tables import INBOX, LOCATIONS, PAGES, RUNS, SPELLINGS, Tables


def crawl_match_export(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the distinct businesses with a known postcode for each crawl root, in visit order."""
    return Tables(spark, data_dir).run(crawl_jobs.crawl_roots, PAGES, RUNS, LOCATIONS)


def crawl_runs_export(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the distinct businesses that match each requested run's filter options."""
    return Tables(spark, data_dir).run(
        crawl_jobs.crawl_runs, PAGES, RUNS, LOCATIONS, SPELLINGS
    )


def crawl_province_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the rows exported to the province files."""
    return Tables(spark, data_dir).run(
        crawl_jobs.crawl_provinces, PAGES, RUNS, LOCATIONS, SPELLINGS
    )


def key_list_crawl_export(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the distinct businesses that match each inbox postcode list, in visit order."""
    return Tables(spark, data_dir).run(crawl_jobs.crawl_key_lists, PAGES, RUNS, INBOX)


def run_province_sets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Normalize each run's user-entered provinces to standard labels and flag unknown values."""
    tables = Tables(spark, data_dir)
    return crawl_exports.validate_run_labels(tables.runs(), tables.provinces())


def place_links(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract place links from each root page, with the province from the preceding heading."""
    tables = Tables(spark, data_dir)
    return crawl_plans.place_links(tables.fetches(), tables.runs(), tables.provinces())


def company_links(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the distinct company links from each place page, in page order."""
    return Tables(spark, data_dir).crawl().company_links


def crawl_visits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every crawl path from a root through a place page to a stored company page."""
    tables = Tables(spark, data_dir)
    crawl = tables.crawl()
    fetch_lookup = crawl.digest.only("fetch_id").renamed(url="company_url")
    visits = crawl.visits(crawl.place_links(tables.provinces()), fetch_lookup)
    return visits.select(
        "root_url",
        "place_position",
        "link_rank",
        "place_url",
        "province",
        "company_url",
        "fetch_id",
    )


def company_dataset_tag(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tag each crawled business by whether its postcode appears in the location table."""
    return crawl_audit.tag_dataset_matches(
        Tables(spark, data_dir).crawl_with_businesses()
    )


def place_hit_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the company links on each place page and how many lead to a known postcode."""
    return crawl_audit.count_links_per_place(
        Tables(spark, data_dir).crawl_with_businesses()
    )


def crawl_funnel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the records remaining after each crawl stage, per root."""
    return crawl_audit.build_funnel(Tables(spark, data_dir).crawl_with_businesses())


def crawl_frontier(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the pages missing from the crawl, with the next action: fetch, retry or give up."""
    return Tables(spark, data_dir).run(crawl_jobs.plan_next_fetches, PAGES, RUNS)


def crawl_depth(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each page's minimum link depth from a crawl root."""
    tables = Tables(spark, data_dir)
    return crawl_audit.compute_page_depths(tables.fetches(), tables.runs())


def paged_listing_walk(spark: SparkSession, data_dir: str) -> DataFrame:
    """Collect each place's company links across all pages of its paginated listing."""
    tables = Tables(spark, data_dir)
    return crawl_audit.collect_paginated_company_links(tables.fetches(), tables.runs())


def rescued_from_cards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recover businesses that were dropped at the company page stage but have a postcode on their listing card."""
    tables = Tables(spark, data_dir)
    return crawl_audit.rescued_from_cards(
        tables.fetches(), tables.runs(), build_postcode_lookup(tables.loads())
    )
