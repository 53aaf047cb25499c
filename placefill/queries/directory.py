"""Queries on the business directory."""

from pyspark.sql import DataFrame, SparkSession

from placefill.jobs import directory as directory_jobs
from placefill.jobs import incremental
from placefill.plans import businesses, directory
from placefill.queries.tables import DIRECTORY, LOCATIONS, Tables


def directory_one_per_postcode(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate the directory to one business per postcode across all province files."""
    return Tables(spark, data_dir).run(directory_jobs.build_directory, DIRECTORY)


def directory_names_joined(spark: SparkSession, data_dir: str) -> DataFrame:
    """Concatenate all business names for each postcode."""
    return directory.concat_names_per_postcode(Tables(spark, data_dir).entries())


def directory_file_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each province file's rows, postcodes, shared postcodes and postcodes retained after deduplication."""
    return directory.compute_file_stats(Tables(spark, data_dir).entries())


def directory_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each business's address and contact history, with a validity period per version."""
    return Tables(spark, data_dir).run(directory_jobs.build_history, DIRECTORY)


def directory_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert all entries into the stored business table in batches and return the final table."""
    return Tables(spark, data_dir).run(incremental.upsert_directory, DIRECTORY)


def contact_classify(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify each entry's contact value as a phone number or a company number."""
    return directory.classify_contacts(Tables(spark, data_dir).entries())


def business_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resolve each entry to a business, across name, address and contact number changes."""
    return businesses.cluster_entries(Tables(spark, data_dir).entries())


def business_register(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build one golden record per business, with the loads for its current postcode."""
    return Tables(spark, data_dir).run(
        directory_jobs.build_register, DIRECTORY, LOCATIONS
    )
