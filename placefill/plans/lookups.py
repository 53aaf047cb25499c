"""Results of searching the member directory by postcode."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, when

from placefill.functions import lookup_status, postcodes, text
from placefill.operators.filters import filter_not_null
from placefill.operators.ordered import first_per_key, last_per_key

VALUE_COLUMNS = ("name", "street", "town", "phone")


def one_per_postcode(lookups: DataFrame) -> DataFrame:
    """Return the first hit for each postcode, with the number of ``hits`` and of distinct ``versions`` among them."""
    keyed = lookups.withColumn("pc6", postcodes.lookup_key(col("postcode")))
    hits = filter_not_null(keyed.filter(lookup_status.is_hit(col("name"))), "pc6")
    hits = hits.withColumns({name: text.empty_to_null(name) for name in VALUE_COLUMNS})
    versions = hits.groupBy("pc6", *VALUE_COLUMNS).agg(
        F.min("line_id").alias("line_id"), count("*").alias("repeats")
    )
    first_hits = first_per_key(
        versions, ["pc6"], ["line_id"], hits=F.sum("repeats"), versions=count("*")
    )
    return first_hits.select("pc6", "line_id", *VALUE_COLUMNS, "hits", "versions")


def get_answered_postcodes(lookups: DataFrame) -> DataFrame:
    """Return the postcodes with at least one lookup that did not end in an error."""
    successful_lookups = lookups.filter(
        lookup_status.parse_status(col("name")) != "error"
    )
    return filter_not_null(successful_lookups.select("pc6"), "pc6").distinct()


def get_latest_state_per_postcode(lookups: DataFrame) -> DataFrame:
    """Return the latest result for each postcode, preferring non-error results. Supports streaming input."""
    status = lookup_status.parse_status(col("name"))
    attempts = filter_not_null(lookups, "pc6").select(
        "pc6",
        "looked_up_at",
        "line_id",
        status.alias("status"),
        when(status == lookup_status.FOUND, col("name")).alias("name"),
    )
    is_error = col("status") == "error"
    latest = last_per_key(
        attempts,
        ["pc6"],
        [~is_error, "looked_up_at", "line_id"],
        attempts=count("*"),
        errors=count_if(is_error),
    )
    return latest.drop("looked_up_at")
