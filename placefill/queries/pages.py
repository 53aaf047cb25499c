"""Queries that parse individual stored pages of the business directory."""

from pyspark.sql import DataFrame, SparkSession

from placefill.jobs import pages as page_jobs
from placefill.plans import companies, pages
from placefill.queries.tables import MEMBER_PAGES, PAGES, Tables


def current_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the current fetch for each URL on both sites, with attempt and failure counts."""
    return (
        Tables(spark, data_dir)
        .run(page_jobs.compact_pages, PAGES, MEMBER_PAGES)
        .drop("html")
    )


def page_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """Convert each page to plain text."""
    return pages.texts(Tables(spark, data_dir).current_pages())


def page_elements(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the headings, paragraphs and bold elements from each page, with their text."""
    return pages.text_elements(Tables(spark, data_dir).current_pages())


def page_links(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract each page's links in order, resolved and split into host, path and slug."""
    return pages.links(Tables(spark, data_dir).current_pages())


def page_province_mentions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the provinces mentioned in each page's URL, falling back to its text."""
    tables = Tables(spark, data_dir)
    return pages.find_province_mentions(tables.current_pages(), tables.provinces())


def listing_blocks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the distinct candidate listing cards from each page."""
    return companies.cards(Tables(spark, data_dir).current_pages())


def listing_block_fields(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the name, address and phone number from each candidate listing card."""
    return companies.extract_card_records(Tables(spark, data_dir).current_pages())


def company_name(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the business name from each page's heading, bold text or URL."""
    return companies.names(Tables(spark, data_dir).current_pages())


def company_address_block(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the address from the lines under each page's head office heading."""
    return companies.extract_block_addresses(Tables(spark, data_dir).current_pages())


def company_address_intro(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the address from each page's opening sentence."""
    return companies.extract_intro_addresses(Tables(spark, data_dir).current_pages())


def company_contact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the phone number and company number from each page."""
    return companies.contacts(Tables(spark, data_dir).current_pages())


def company_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract one business record per page: name, address with fallback, and contact number."""
    return Tables(spark, data_dir).run(page_jobs.extract_records, PAGES)


def recrawl_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect business fields that changed between consecutive fetches of a page."""
    return companies.detect_field_changes(Tables(spark, data_dir).fetches())
