"""Run the full pipeline, from stored pages to the final location file, as one restartable job."""

from functools import partial

from pyspark.sql import SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from placefill.errors import OutputError
from placefill.jobs.crawl import crawl_provinces
from placefill.jobs.members import look_up_members
from placefill.jobs.result import JobResult, finish_job
from placefill.jobs.stages import StageResult, fingerprint, run_stage
from placefill.operators.lookup import Lookup
from placefill.plans import directory, enrichment, lookups
from placefill.session import run_concurrently
from placefill.settings import DIRECTORY_SITE, MEMBER_SITE, Site
from placefill.sources import inputs, outputs
from placefill.sources.formats import LOCATION_SEPARATOR


def enrich_end_to_end(
    spark: SparkSession,
    locations: str,
    pages: str,
    roots: str,
    spellings: str,
    searches: str,
    member_pages: str,
    work: str,
    output: str,
    site: Site = DIRECTORY_SITE,
    member_site: Site = MEMBER_SITE,
) -> JobResult:
    """Run the crawl, enrich, lookup and fill stages, and write each location's best name, address and numbers.

    The first three stages write CSV files under ``work`` in the same format as the standalone jobs, and the
    last stage fills missing values in the enriched file. The crawl and lookup stages also write a table with
    one row per postcode. A rerun with the same ``work`` reuses every completed stage whose inputs are
    unchanged.
    """
    locations_df = inputs.read_locations(spark, locations, numbered=True)
    locations_fingerprint = fingerprint(spark, locations)

    def get_dependencies(source_site: Site, *paths: str) -> list[str]:
        return [
            locations_fingerprint,
            source_site.origin,
            *(fingerprint(spark, path) for path in paths),
        ]

    def crawl(folder: str) -> None:
        records_df = crawl_provinces(
            spark, pages, roots, locations, spellings, f"{folder}/csv", site=site
        ).rows
        entries_df = records_df.withColumns(
            {"entry_id": col("line_no"), "pc6": col("postcode")}
        )
        outputs.write_table(
            enrichment.select_directory_values(
                directory.deduplicate_by_postcode(entries_df)
            ),
            f"{folder}/table",
        )

    def enrich(crawl_stage: StageResult, folder: str) -> None:
        directory_lookup = Lookup.build(
            spark.read.parquet(f"{crawl_stage.folder}/table"), "pc6"
        )
        outputs.write_csv(
            enrichment.with_directory(locations_df, directory_lookup),
            f"{folder}/csv",
            LOCATION_SEPARATOR,
        )

    def look_up(folder: str) -> None:
        records_df = look_up_members(
            spark, locations, searches, member_pages, f"{folder}/csv", member_site
        ).rows
        distinct_results_df = records_df.groupBy(
            "postcode", *lookups.VALUE_COLUMNS
        ).agg(F.min("row_id").alias("line_id"))
        hits_df = lookups.one_per_postcode(distinct_results_df)
        outputs.write_table(enrichment.select_lookup_values(hits_df), f"{folder}/table")

    def run_crawl_and_enrich_stages() -> tuple[StageResult, StageResult]:
        provinces_repr = repr(inputs.read_provinces(spark, spellings))
        crawl_stage = run_stage(
            spark,
            work,
            "provinces",
            [provinces_repr, *get_dependencies(site, pages, roots)],
            crawl,
        )
        return crawl_stage, run_stage(
            spark,
            work,
            "enriched",
            [locations_fingerprint, crawl_stage.folder],
            partial(enrich, crawl_stage),
        )

    def run_lookup_stage() -> StageResult:
        return run_stage(
            spark,
            work,
            "lookups",
            get_dependencies(member_site, searches, member_pages),
            look_up,
        )

    (crawl_stage, enrich_stage), lookup_stage = run_concurrently(
        spark, [run_crawl_and_enrich_stages, run_lookup_stage]
    )
    enriched_df = inputs.read_locations(spark, f"{enrich_stage.folder}/csv")
    final_df = enrichment.resolve_best_values(
        enriched_df, spark.read.parquet(f"{lookup_stage.folder}/table")
    )
    read_count = locations_df.count()
    written_count = outputs.write_csv(final_df, output, LOCATION_SEPARATOR, bom=True)
    if read_count != written_count:
        raise OutputError(
            f"Read {read_count} locations but wrote {written_count} to {output}"
        )

    stages = {
        "provinces": crawl_stage,
        "enriched": enrich_stage,
        "lookups": lookup_stage,
    }
    return finish_job(
        "enrich_end_to_end",
        final_df,
        rows_read=read_count,
        rows_written=written_count,
        stage_folders={name: stage.folder for name, stage in stages.items()},
        reused_stages=[name for name, stage in stages.items() if stage.reused],
    )
