"""Names and readers for the standard tables in a data folder."""

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from placefill.functions.provinces import Provinces
from placefill.jobs.result import JobResult
from placefill.plans import locations, pages
from placefill.plans.crawl import Crawl
from placefill.sources import inputs
from placefill.sources.scratch import new_scratch_path

LOCATIONS = "load_locations"
DIRECTORY = "directory_entries"
LOOKUPS = "lookup_entries"
RUNS = "crawl_runs"
PAGES = "crawl_pages"
SEARCHES = "search_pages"
MEMBER_PAGES = "member_pages"
INBOX = "inbox_files"
VERDICTS = "match_reviews"
SPELLINGS = "province_variants"


@dataclass(frozen=True)
class Tables:
    """Reader for a folder containing one ``<table>.parquet`` for each table name above."""

    spark: SparkSession
    folder: str

    def path(self, table: str) -> str:
        return f"{self.folder}/{table}.parquet"

    def run(
        self, job: Callable[..., JobResult], *tables: str, **options: object
    ) -> DataFrame:
        """Run ``job`` with the table paths followed by a new scratch output path, and return its result rows."""
        return job(
            self.spark,
            *map(self.path, tables),
            new_scratch_path(self.spark, job.__name__),
            **options,
        ).rows

    def locations(self) -> DataFrame:
        return inputs.read_locations(self.spark, self.path(LOCATIONS))

    def loads(self) -> DataFrame:
        return inputs.read_loads(self.spark, self.path(LOCATIONS))

    def entries(self) -> DataFrame:
        return inputs.read_exported_entries(self.spark, self.path(DIRECTORY))

    def lookups(self) -> DataFrame:
        return inputs.read_lookups(self.spark, self.path(LOOKUPS))

    def fetches(self, table: str = PAGES) -> DataFrame:
        return inputs.read_fetches(self.spark, self.path(table))

    def current_pages(self, table: str = PAGES) -> DataFrame:
        return pages.get_current_pages(self.fetches(table))

    def searches(self) -> DataFrame:
        return inputs.read_searches(self.spark, self.path(SEARCHES))

    def runs(self) -> DataFrame:
        return inputs.read_runs(self.spark, self.path(RUNS))

    def provinces(self) -> Provinces:
        return inputs.read_provinces(self.spark, self.path(SPELLINGS))

    def crawl(self) -> Crawl:
        return Crawl.read(self.fetches(), self.runs())

    def crawl_with_businesses(self) -> Crawl:
        return Crawl.read(
            self.fetches(),
            self.runs(),
            known_postcodes=locations.build_postcode_lookup(self.loads()),
        )
