"""Record matching queries that use stricter or looser criteria than postcode equality."""

from pyspark.sql import DataFrame, SparkSession

from placefill.plans import matching
from placefill.queries.tables import Tables


def address_match(spark: SparkSession, data_dir: str) -> DataFrame:
    """Match each location to the latest directory entry with the same postcode and house number."""
    tables = Tables(spark, data_dir)
    return matching.match_by_house_number(tables.loads(), tables.entries())


def name_match(spark: SparkSession, data_dir: str) -> DataFrame:
    """Match each stable's user-entered name to the most similar directory name with the same postcode."""
    tables = Tables(spark, data_dir)
    return matching.match_by_name(tables.loads(), tables.entries())


def approx_similar_names(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fuzzy-match business names between the two directories, regardless of postcode."""
    tables = Tables(spark, data_dir)
    return matching.find_similar_names(tables.entries(), tables.lookups())


def postcode_repair(spark: SparkSession, data_dir: str) -> DataFrame:
    """Suggest a postcode for each location whose postcode is missing or invalid."""
    tables = Tables(spark, data_dir)
    return matching.repair_postcodes(tables.loads(), tables.entries())


def nearest_listed_postcode(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the nearest directory postcode in the same area for each unmatched location postcode."""
    tables = Tables(spark, data_dir)
    return matching.find_nearest_listed_postcodes(tables.loads(), tables.entries())


def postcode_town_consensus(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resolve each postcode's town by majority vote across locations, directory entries and lookups."""
    tables = Tables(spark, data_dir)
    return matching.resolve_town_by_majority(
        tables.loads(), tables.entries(), tables.lookups()
    )
