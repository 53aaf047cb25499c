"""Business directory transformations: process province file entries and select one business per postcode."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    col,
    collect_list,
    count,
    count_if,
    least,
    lit,
    lower,
    max_by,
    sort_array,
    struct,
    when,
    zeroifnull,
)

from placefill.functions import contacts, text
from placefill.operators.filters import filter_not_null
from placefill.operators.ordered import (
    first_per_key,
    last_per_key,
    with_previous_row,
    with_row_number,
    with_running_aggregate,
)
from placefill.sources.scratch import materialize

BUSINESS_KEY = ["pc6", "name_key"]


def filter_valid_postcodes(entries: DataFrame) -> DataFrame:
    """Return the rows with a non-null ``pc6``."""
    return filter_not_null(entries, "pc6")


def with_business_key(entries: DataFrame) -> DataFrame:
    """Filter to entries with a valid postcode and add ``name_key`` to complete the business key."""
    return filter_valid_postcodes(entries).withColumn("name_key", text.name_key("name"))


def rank() -> Column:
    """Return the ascending sort key that ranks entries within a postcode: name, then file, then position.

    Names are compared by code point, without trimming. Entries without a name sort last.
    """
    name = text.null_to_empty("name")
    return struct(
        (name == "").alias("nameless"), name.alias("name"), "file_name", "entry_id"
    )


def normalize_company_number(contact: Column | str) -> Column:
    """Normalize a contact value to a company number: drop the float suffix and trim, preserving leading zeros."""
    return text.trim(text.drop_float_suffix(contact))


def deduplicate_by_postcode(entries: DataFrame) -> DataFrame:
    """Return the top-ranked entry and the entry count for each valid postcode, across all files and exports."""
    candidates = filter_valid_postcodes(entries).select(
        "pc6", "entry_id", "file_name", "name", "street", "town", "contact"
    )
    top_entries = first_per_key(candidates, ["pc6"], [rank()], entries=count("*"))
    return top_entries.withColumn(
        "contact", normalize_company_number("contact")
    ).withColumnRenamed("contact", "kvk_nummer")


def build_winner_history(entries: DataFrame) -> DataFrame:
    """Return ``pc6, exported_at, entry_id, name`` for each entry that ranked first in its postcode when exported."""
    candidates = filter_valid_postcodes(entries).select(
        "pc6", "exported_at", "entry_id", "file_name", "name"
    )
    per_export = first_per_key(candidates, ["pc6", "exported_at"], [rank()])
    with_prior_best = with_running_aggregate(
        per_export, ["pc6"], ["exported_at"], "to_beat", F.min, rank()
    )
    return with_prior_best.filter(
        col("to_beat").isNull() | (rank() < col("to_beat"))
    ).drop("file_name", "to_beat")


def concat_names_per_postcode(entries: DataFrame, separator: str = " | ") -> DataFrame:
    """Concatenate the sorted business names of each postcode, deduplicated case-insensitively."""
    named_entries = (
        filter_valid_postcodes(entries)
        .select(
            "pc6",
            "file_name",
            "entry_id",
            text.placeholder_to_null(text.trim("name")).alias("name"),
        )
        .filter(col("name").isNotNull())
        .withColumn("name_key", lower("name"))
    )
    # Deduplicate before collect_list so that the array is never larger than the output value.
    distinct_names = first_per_key(
        named_entries, BUSINESS_KEY, ["file_name", "entry_id"]
    )
    return distinct_names.groupBy("pc6").agg(
        array_join(sort_array(collect_list("name")), separator).alias("names"),
        count("*").alias("name_count"),
    )


def classify_contacts(entries: DataFrame) -> DataFrame:
    """Classify each entry's contact value as a phone number or a company number, and normalize it."""
    return entries.select(
        "entry_id",
        contacts.kind("contact").alias("kind"),
        contacts.normalize_contact_number("contact").alias("contact"),
    )


def compute_file_stats(entries: DataFrame) -> DataFrame:
    """Count each province file's entries, postcodes, shared postcodes and postcodes in which it ranks first."""
    file_postcode_stats = materialize(
        entries.groupBy("file_name", "pc6").agg(
            count("*").alias("entries"),
            count_if(text.trim("contact").rlike(r"\A0[0-9]{7}\z")).alias(
                "leading_zero_contacts"
            ),
            F.min(rank()).alias("rank"),
        )
    )
    valid_stats = file_postcode_stats.dropna(subset="pc6")
    per_postcode = valid_stats.groupBy("pc6").agg(
        F.min("rank").alias("rank"), count("*").alias("files")
    )
    # A file always ranks first in its unshared postcodes, so counting them here avoids a join back to the stats.
    top_rank_counts = per_postcode.groupBy("rank.file_name").agg(
        count("*").alias("won"), count_if(col("files") == 1).alias("unshared")
    )
    totals = file_postcode_stats.groupBy("file_name").agg(
        F.sum("entries").alias("entries"),
        F.sum(when(col("pc6").isNull(), col("entries")).otherwise(0)).alias(
            "invalid_entries"
        ),
        count("pc6").alias("postcodes"),
        F.sum("leading_zero_contacts").alias("leading_zero_contacts"),
    )
    return totals.join(top_rank_counts, "file_name", "left").select(
        "file_name",
        "entries",
        "invalid_entries",
        "postcodes",
        (col("postcodes") - zeroifnull("unshared")).alias("shared_postcodes"),
        zeroifnull("won").alias("won_postcodes"),
        "leading_zero_contacts",
    )


def build_version_history(entries: DataFrame) -> DataFrame:
    """Build an SCD Type 2 history of each business's street, town and contact, with validity periods.

    An export starts a new version if its values differ from the previous export's. A business missing from
    an export keeps its current version open.
    """
    tracked_columns = ["street", "town", "contact"]
    exports = with_business_key(entries).select(
        *BUSINESS_KEY,
        col("exported_at").alias("valid_from"),
        "entry_id",
        *tracked_columns,
    )
    per_export = last_per_key(exports, [*BUSINESS_KEY, "valid_from"], ["entry_id"])
    per_export = per_export.withColumn(
        "contact", normalize_company_number("contact")
    ).drop("entry_id")

    is_unchanged = least(
        *(col(name).eqNullSafe(col("previous")[name]) for name in tracked_columns)
    )
    with_previous = with_previous_row(
        per_export, BUSINESS_KEY, ["valid_from"], tracked_columns
    )
    changes = with_previous.filter(col("previous").isNull() | ~is_unchanged).drop(
        "previous"
    )
    versions = materialize(
        with_row_number(changes, BUSINESS_KEY, ["valid_from"], "version_no")
    )
    end_times = versions.select(
        *BUSINESS_KEY,
        (col("version_no") - 1).alias("version_no"),
        col("valid_from").alias("valid_to"),
    )
    return versions.join(end_times, [*BUSINESS_KEY, "version_no"], "left").select(
        *BUSINESS_KEY, "version_no", *tracked_columns, "valid_from", "valid_to"
    )


def as_businesses(entries: DataFrame) -> DataFrame:
    """Convert each entry with a valid postcode to a single-entry business record for :func:`merge_businesses`."""
    return with_business_key(entries).select(
        *BUSINESS_KEY,
        "entry_id",
        "name",
        "street",
        "town",
        "contact",
        col("exported_at").alias("first_seen"),
        col("exported_at").alias("last_seen"),
        lit(1).cast("bigint").alias("entries"),
    )


def merge_businesses(businesses: DataFrame) -> DataFrame:
    """Merge to one row per business with its latest values and totals. The merge is associative and commutative."""
    latest_values = max_by(
        struct("entry_id", "name", "street", "town", "contact"),
        struct("last_seen", "entry_id"),
    )
    merged = businesses.groupBy(*BUSINESS_KEY).agg(
        latest_values.alias("newest"),
        F.min("first_seen").alias("first_seen"),
        F.max("last_seen").alias("last_seen"),
        F.sum("entries").alias("entries"),
    )
    return merged.select(
        *BUSINESS_KEY, "newest.*", "first_seen", "last_seen", "entries"
    )
