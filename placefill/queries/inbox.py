"""Queries on the files delivered to the inbox."""

from pyspark.sql import DataFrame, SparkSession

from placefill.jobs import inbox
from placefill.queries.tables import INBOX, LOCATIONS, Tables


def inbox_header_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate the header of each directory and location file and report missing columns."""
    return Tables(spark, data_dir).run(inbox.check_inbox, INBOX)


def inbox_directory_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the records from all accepted directory files into one table."""
    return Tables(spark, data_dir).run(inbox.load_directory_files, INBOX)


def inbox_location_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the records from all accepted location files into one table, even if their headers differ."""
    return (
        Tables(spark, data_dir).run(inbox.load_location_files, INBOX).drop("file_name")
    )


def inbox_enrich_export(spark: SparkSession, data_dir: str) -> DataFrame:
    """Enrich each inbox location with the inbox directory row that matches its postcode."""
    return Tables(spark, data_dir).run(inbox.enrich_inbox, INBOX)


def inbox_key_lists(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the lines of the inbox postcode lists, flagging those missing from the location table."""
    return Tables(spark, data_dir).run(inbox.read_key_lists, INBOX, LOCATIONS)
