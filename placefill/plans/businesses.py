"""Entity resolution: match entries for the same business across changes of address, name or contact number."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    count,
    lit,
    max_by,
    min_by,
    struct,
    when,
    zeroifnull,
)

from placefill.functions import contacts, text
from placefill.operators.filters import filter_not_null
from placefill.operators.graph import connected_components
from placefill.operators.lookup import Lookup
from placefill.plans import directory, locations
from placefill.sources.scratch import materialize

VERDICTS = ("confirmed", "contradicted", "missed", "unknown")


def cluster_entries(entries: DataFrame) -> DataFrame:
    """Cluster entries transitively linked by shared identifiers, returning ``entry_id, business_id, entries``.

    An entry has up to two identifiers: its contact number, and its postcode combined with its name. The graph
    uses identifiers as nodes and entries as edges, so a widely shared number becomes a single node instead of
    a quadratic number of pairs. The ``business_id`` is the lowest ``entry_id`` in the cluster.
    """
    identifiers_df = materialize(
        entries.select(
            "entry_id",
            contacts.normalize_contact_number("contact").alias("source"),
            concat("pc6", text.placeholder_to_null(text.name_key("name"))).alias(
                "target"
            ),
        )
    )
    components = connected_components(
        identifiers_df.select("source", "target").dropna()
    )
    node = coalesce("source", "target", concat(lit("#"), "entry_id"))
    members_df = components.attach(
        identifiers_df.select("entry_id", node.alias("node"))
    ).select("entry_id", coalesce("component", "node").alias("component"))
    clusters_df = members_df.groupBy("component").agg(
        F.min("entry_id").alias("business_id"), count("*").alias("entries")
    )
    return (
        Lookup.build(clusters_df, "component")
        .attach(members_df, "inner")
        .drop("component")
    )


def build_golden_records(
    entries: DataFrame, membership: DataFrame, loads: DataFrame
) -> DataFrame:
    """Return each field's latest valid value and the postcode's load count per business from :func:`cluster_entries`."""
    cleaned_fields = {
        "pc6": col("pc6"),
        **{
            name: text.placeholder_to_null(text.trim(name))
            for name in ("name", "street", "town")
        },
        "kvk_nummer": contacts.kvk("contact"),
        "phone": contacts.phone("contact"),
    }

    def get_latest_non_null(name: str) -> Column:
        return max_by(
            name, when(col(name).isNotNull(), struct("exported_at", "entry_id"))
        ).alias(name)

    records_df = (
        entries.withColumns(cleaned_fields)
        .join(membership.select("entry_id", "business_id"), "entry_id")
        .groupBy("business_id")
        .agg(*map(get_latest_non_null, cleaned_fields), count("*").alias("entries"))
    )
    loads_by_postcode = Lookup.build(
        locations.aggregate_by_postcode(loads), "pc6"
    ).renamed(location_rows="loads")
    return loads_by_postcode.attach(records_df).withColumn("loads", zeroifnull("loads"))


def audit_postcode_matches(
    loads: DataFrame, entries: DataFrame, membership: DataFrame
) -> DataFrame:
    """For each load with a company or phone number, check that its postcode and number match the same business.

    The ``verdict`` is 'unknown' if no entry has the number, 'missed' if the postcode has no entry, and otherwise
    'confirmed' or 'contradicted'. A company number takes precedence over a phone number, even if it is unknown.
    """
    members_df = materialize(
        entries.join(membership.select("entry_id", "business_id"), "entry_id")
    )
    # Entries that share a number have the same business_id, so any of them can supply it.
    grouped_by_number = members_df.groupBy(
        contacts.normalize_contact_number("contact").alias("identifier")
    )
    number_lookup = Lookup.build(
        grouped_by_number.agg(F.min("business_id").alias("typed_business_id")),
        "identifier",
    )
    top_ranked_id = min_by("business_id", directory.rank()).alias(
        "attached_business_id"
    )
    postcode_lookup = Lookup.build(members_df.groupBy("pc6").agg(top_ranked_id), "pc6")

    identifier = coalesce(contacts.kvk("kvk_nummer"), contacts.phone("phone")).alias(
        "identifier"
    )
    identified_df = filter_not_null(
        loads.select("row_id", "pc6", identifier), "identifier"
    )
    expected_id = col("typed_business_id")
    matched_id = col("attached_business_id")
    verdict = (
        when(expected_id.isNull(), "unknown")
        .when(matched_id.isNull(), "missed")
        .when(expected_id == matched_id, "confirmed")
    )
    return postcode_lookup.attach(number_lookup.attach(identified_df)).withColumn(
        "verdict", verdict.otherwise("contradicted")
    )
