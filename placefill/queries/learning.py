"""Queries that train and apply machine learning models."""

from pyspark.sql import DataFrame, SparkSession

from placefill.jobs import learning
from placefill.learning import page_layouts
from placefill.queries.tables import (
    DIRECTORY,
    LOCATIONS,
    LOOKUPS,
    PAGES,
    VERDICTS,
    Tables,
)


def learned_business_match(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict the probability that each (directory entry, lookup hit) pair refers to the same business."""
    return Tables(spark, data_dir).run(
        learning.train_business_match, VERDICTS, DIRECTORY, LOOKUPS
    )


def learned_lookup_priority(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict the probability that a search finds a member for each location postcode."""
    return Tables(spark, data_dir).run(
        learning.train_lookup_priority, LOCATIONS, DIRECTORY, LOOKUPS
    )


def learned_address_extraction(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract addresses with rules on pages where they are reliable, falling back to a model trained on those pages."""
    return Tables(spark, data_dir).run(learning.train_address_extraction, PAGES)


def page_layout_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster pages by markup similarity and report how often the extraction rules succeed per cluster."""
    return page_layouts.cluster_layouts(Tables(spark, data_dir).current_pages())
