"""Compact the fetch logs into a page table and extract business records."""

from pyspark.sql import SparkSession
from pyspark.sql.functions import count, length, lit

from placefill.jobs.result import JobResult, finish_job
from placefill.plans import companies
from placefill.plans import pages as page_plans
from placefill.sources import inputs, outputs


def compact_pages(
    spark: SparkSession, pages: str, member_pages: str, output: str
) -> JobResult:
    """Write one row per site and URL with the current page's HTML and the fetch and failure counts.

    The crawl, lookup and extraction jobs can read this table instead of either log to avoid shuffling HTML.
    """
    crawl_df, member_df = (
        page_plans.compacted(inputs.read_fetches(spark, path)).select(
            lit(site).alias("site"), "*"
        )
        for site, path in ((inputs.CRAWL_LOG, pages), (inputs.MEMBER_LOG, member_pages))
    )
    combined_df = (
        crawl_df.union(member_df)
        .withColumn("html_length", length("html").cast("bigint"))
        .select(
            "site",
            "url",
            "fetch_id",
            "fetched_at",
            "html_length",
            "fetches",
            "failures",
            "html",
        )
    )
    table, report = outputs.write_table(
        combined_df, output, urls=count("*"), with_page=count("fetch_id")
    )
    return finish_job("compact_pages", table, **report)


def extract_records(spark: SparkSession, pages: str, output: str) -> JobResult:
    """Write one business record per current page. Unparseable pages produce nulls without failing the job."""
    records = companies.records(
        page_plans.get_current_pages(inputs.read_pages(spark, pages)).drop("fetched_at")
    )
    table, report = outputs.write_table(
        records, output, pages=count("*"), with_postcode=count("postcode")
    )
    return finish_job("extract_records", table, **report)
