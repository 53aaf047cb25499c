"""Enrich the location file from the business directory, from the member lookups, or from both."""

from pyspark.sql import SparkSession
from pyspark.sql.functions import col, count, count_if

from placefill.errors import InputError
from placefill.jobs.result import JobResult, finish_job
from placefill.operators.lookup import Lookup
from placefill.plans import businesses, enrichment
from placefill.plans import directory as directory_plans
from placefill.plans import lookups as lookup_plans
from placefill.sources import inputs, outputs
from placefill.sources.formats import LOCATION_SEPARATOR
from placefill.sources.scratch import materialize_measured

_MAX_KEYS_IN_MESSAGE = 5


def enrich_from_directory(
    spark: SparkSession, locations: str, directory: str, output: str
) -> JobResult:
    """Left join the locations to the province files, deduplicated by postcode, and write the result."""
    locations_df = inputs.read_locations(spark, locations)
    deduplicated_df = directory_plans.deduplicate_by_postcode(
        inputs.read_directory(spark, directory)
    )
    directory_lookup = Lookup.build(
        enrichment.select_directory_values(deduplicated_df), "pc6"
    )
    enriched_df = enrichment.with_directory(locations_df, directory_lookup)
    written_count = outputs.write_csv(enriched_df, output, LOCATION_SEPARATOR)
    metrics = {
        "rows_read": locations_df.count(),
        "directory_postcodes": directory_lookup.count,
        "rows_written": written_count,
    }
    return finish_job("enrich_from_directory", enriched_df, **metrics)


def fill_from_lookups(
    spark: SparkSession, locations: str, lookups: str, output: str, strict: bool = False
) -> JobResult:
    """Write the locations with blank name, street, town and phone values filled from the lookup file.

    If a postcode has multiple usable lookup rows, use the first, or raise an error when ``strict`` is set.
    """
    locations_df = inputs.read_locations(spark, locations)
    hits_df, metrics = materialize_measured(
        lookup_plans.one_per_postcode(inputs.read_lookups(spark, lookups)),
        lookup_postcodes=count("*"),
        repeated_keys=count_if(col("hits") > 1),
    )
    if strict and metrics["repeated_keys"]:
        sample_keys = [
            row.pc6
            for row in hits_df.filter(col("hits") > 1)
            .orderBy("pc6")
            .take(_MAX_KEYS_IN_MESSAGE)
        ]
        raise InputError(
            f"{metrics['repeated_keys']} postcodes have several hits in {lookups}, such as {sample_keys}"
        )
    filled_df = enrichment.fill_blanks(
        locations_df, Lookup.build(enrichment.select_lookup_values(hits_df), "pc6")
    )
    written_count = outputs.write_csv(filled_df, output, LOCATION_SEPARATOR, bom=True)
    return finish_job(
        "fill_from_lookups", filled_df, rows_written=written_count, **metrics
    )


def enrich_from_both(
    spark: SparkSession, locations: str, directory: str, lookups: str, output: str
) -> JobResult:
    """Write each location's name, address and numbers, by source priority: manual entry, directory, then lookup."""
    loads_df = inputs.read_loads(spark, locations, numbered=True)
    combined_lookup = enrichment.build_combined_lookup(
        inputs.read_directory(spark, directory), inputs.read_lookups(spark, lookups)
    )
    enriched_df = enrichment.best_values(combined_lookup.attach(loads_df))
    written_count = outputs.write_csv(enriched_df, output, LOCATION_SEPARATOR, bom=True)
    return finish_job(
        "enrich_from_both",
        enriched_df,
        known_postcodes=combined_lookup.count,
        rows_written=written_count,
    )


def audit_enrichment(
    spark: SparkSession, locations: str, directory: str, output: str
) -> JobResult:
    """Validate the enrichment against the numbers entered on the loads, and write the rows that need correction.

    A row needs correction if its number matches a known business but its postcode matches a different one, or none.
    """
    loads_df = inputs.read_loads(spark, locations, numbered=True)
    entries_df = inputs.read_directory(spark, directory)
    verdict_counts = {
        verdict: count_if(col("verdict") == verdict) for verdict in businesses.VERDICTS
    }
    audited_df, metrics = materialize_measured(
        businesses.audit_postcode_matches(
            loads_df, entries_df, businesses.cluster_entries(entries_df)
        ),
        **verdict_counts,
    )
    mismatched_df = audited_df.filter(col("verdict").isin("contradicted", "missed"))
    written_count = outputs.write_csv(mismatched_df, output, LOCATION_SEPARATOR)
    return finish_job(
        "audit_enrichment", audited_df, rows_to_correct=written_count, **metrics
    )
