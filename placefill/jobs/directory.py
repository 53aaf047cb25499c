"""Build tables from the full business directory."""

from pyspark.sql import SparkSession
from pyspark.sql.functions import col, count, count_if

from placefill.jobs.result import JobResult, finish_job
from placefill.plans import businesses
from placefill.plans import directory as directory_plans
from placefill.sources import inputs, outputs


def build_directory(spark: SparkSession, directory: str, output: str) -> JobResult:
    """Write the enrichment lookup table, deduplicated to one business per postcode."""
    deduplicated_df = directory_plans.deduplicate_by_postcode(
        inputs.read_directory(spark, directory)
    )
    directory_df, metrics = outputs.write_table(
        deduplicated_df, output, postcodes=count("*")
    )
    return finish_job("build_directory", directory_df, **metrics)


def build_history(spark: SparkSession, entries: str, output: str) -> JobResult:
    """Write the version history of each business's address and contact numbers, with validity periods."""
    versions_df = directory_plans.build_version_history(
        inputs.read_exported_entries(spark, entries)
    )
    history_df, metrics = outputs.write_table(
        versions_df,
        output,
        versions=count("*"),
        businesses=count_if(col("version_no") == 1),
    )
    return finish_job("build_history", history_df, **metrics)


def build_register(
    spark: SparkSession, entries: str, locations: str, output: str
) -> JobResult:
    """Write each business's golden record to ``output/register`` and map entries to them in ``output/membership``."""
    entries_df = inputs.read_exported_entries(spark, entries)
    membership_df, membership_metrics = outputs.write_table(
        businesses.cluster_entries(entries_df),
        f"{output}/membership",
        entries=count("*"),
    )
    golden_records_df = businesses.build_golden_records(
        entries_df, membership_df, inputs.read_loads(spark, locations)
    )
    register_df, register_metrics = outputs.write_table(
        golden_records_df, f"{output}/register", businesses=count("*")
    )
    return finish_job(
        "build_register", register_df, **membership_metrics, **register_metrics
    )
