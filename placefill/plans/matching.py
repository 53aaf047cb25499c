"""Record matching beyond an exact postcode join: by house number, name, street and postcode proximity."""

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc,
    coalesce,
    col,
    count,
    desc,
    last,
    least,
    lit,
    struct,
    when,
    zeroifnull,
)

from placefill.functions import columns, lookup_status, postcodes, streets, text
from placefill.operators.closest_text import find_closest_text
from placefill.operators.filters import filter_not_null
from placefill.operators.lookup import Lookup
from placefill.operators.ordered import last_per_key, majority_vote
from placefill.operators.similarity_join import trigram_join
from placefill.plans import directory, locations

ACCEPTED_NAME_SIMILARITY = 0.75
SIMILAR_NAME_THRESHOLD = 0.7


def match_by_house_number(loads: DataFrame, entries: DataFrame) -> DataFrame:
    """Match each location that has a postcode and house number to the latest directory entry sharing both."""
    join_keys = ["pc6", "house_number"]

    def with_address_key(df: DataFrame) -> DataFrame:
        with_house_number = df.filter(col("street") != "").withColumn(
            "house_number", streets.house_number("street")
        )
        return filter_not_null(with_house_number, "house_number", "pc6")

    candidates = with_address_key(entries).select(
        *join_keys, "exported_at", "entry_id", col("name").alias("dir_name")
    )
    latest_entries = last_per_key(
        candidates, join_keys, ["exported_at", "entry_id"], candidates=count("*")
    ).drop("exported_at")
    matched = Lookup.build(latest_entries, *join_keys).attach(
        with_address_key(loads).select("row_id", *join_keys)
    )
    return matched.select(
        "row_id",
        *join_keys,
        zeroifnull("candidates").alias("candidates"),
        "entry_id",
        "dir_name"
    )


def match_by_name(
    loads: DataFrame,
    entries: DataFrame,
    min_similarity: float = ACCEPTED_NAME_SIMILARITY,
) -> DataFrame:
    """Fuzzy-match each distinct input name to the closest directory name in its postcode, normalizing both."""

    def select_normalized_names(df: DataFrame, output_column: str) -> DataFrame:
        normalized = _spellings([df], "name").select("pc6", _normalize_text("name"))
        return filter_not_null(normalized.toDF("key", output_column), output_column)

    best_matches = find_closest_text(
        select_normalized_names(loads, "typed"),
        select_normalized_names(entries, "known"),
    )
    is_accepted = coalesce(col("similarity") >= min_similarity, lit(False))
    return best_matches.toDF("pc6", "typed_name", "dir_name", "similarity").withColumn(
        "accepted", is_accepted
    )


def find_similar_names(
    entries: DataFrame, lookups: DataFrame, threshold: float = SIMILAR_NAME_THRESHOLD
) -> DataFrame:
    """Find all pairs of similar normalized names between the two directories, regardless of postcode."""
    hits = lookups.filter(lookup_status.is_hit(col("name")))
    pairs = trigram_join(
        entries.select(_normalize_text("name")),
        hits.select(_normalize_text("name")),
        threshold,
    )
    return pairs.toDF("dir_name", "lookup_name", "similarity")


def repair_postcodes(loads: DataFrame, entries: DataFrame) -> DataFrame:
    """For each location whose postcode fits no country format, propose the most common one for its street and town."""
    join_keys = ["town", "street"]

    def select_normalized_address(
        df: DataFrame, *passthrough_columns: str
    ) -> DataFrame:
        return df.select(
            *passthrough_columns,
            _normalize_text("town").alias("town"),
            streets.extract_street_name("street").alias("street")
        )

    address_counts = filter_not_null(
        select_normalized_address(
            _spellings([loads, entries], *join_keys), "pc6", "count"
        ),
        *join_keys
    )
    proposals = Lookup.build(
        majority_vote(address_counts, join_keys, "pc6").drop("all_votes"), *join_keys
    )
    invalid_loads = loads.filter(
        col("pc6").isNull()
        & postcodes.detect_country(postcodes.normalize_compact("postcode")).isNull()
    )
    return proposals.attach(select_normalized_address(invalid_loads, "row_id")).select(
        "row_id",
        col("pc6").alias("proposed_pc6"),
        zeroifnull("votes").alias("votes"),
        zeroifnull("choices").alias("candidates"),
    )


def find_nearest_listed_postcodes(loads: DataFrame, entries: DataFrame) -> DataFrame:
    """For each location postcode not in the directory, find the nearest listed one in its area by letter pair."""
    directory_postcodes = directory.deduplicate_by_postcode(entries).select(
        "pc6", struct("pc6", "name").alias("listed")
    )
    all_postcodes = (
        locations.aggregate_by_postcode(loads)
        .select("pc6")
        .join(directory_postcodes, "pc6", "full")
    )

    def find_neighbor(order: Column) -> Column:
        # An area has at most 26 x 26 postcodes, so each window partition is small.
        return last("listed", ignorenulls=True).over(
            Window.partitionBy(postcodes.area("pc6")).orderBy(order)
        )

    def with_distance(neighbor_column: str) -> Column:
        neighbor = col(neighbor_column)
        distance = F.abs(
            postcodes.letter_pair_index("pc6")
            - postcodes.letter_pair_index(neighbor["pc6"])
        )
        fields = columns.struct(
            distance=distance, nearest_pc6=neighbor["pc6"], dir_name=neighbor["name"]
        )
        return when(neighbor.isNotNull(), fields)

    return (
        all_postcodes.withColumns(
            {"below": find_neighbor(asc("pc6")), "above": find_neighbor(desc("pc6"))}
        )
        .filter(col("listed").isNull())
        .withColumn("nearest", least(with_distance("below"), with_distance("above")))
        .select("pc6", "nearest.nearest_pc6", "nearest.distance", "nearest.dir_name")
    )


def resolve_town_by_majority(
    loads: DataFrame, entries: DataFrame, lookups: DataFrame
) -> DataFrame:
    """Resolve each postcode's town by majority vote, weighting every row of the three tables equally."""
    town_counts = filter_not_null(
        _spellings([loads, entries, lookups], "town").withColumn(
            "town", _normalize_text("town")
        ),
        "town",
    )
    return majority_vote(town_counts, ["pc6"], "town").select(
        "pc6",
        "town",
        "votes",
        col("choices").alias("towns"),
        (col("votes") / col("all_votes")).alias("share"),
    )


def _spellings(tables: Sequence[DataFrame], *value_columns: str) -> DataFrame:
    """Return a valid ``pc6``, the value columns and a ``count`` per distinct combination of raw postcode and values.

    Raw values in loads have low cardinality, so they are aggregated before being normalized.
    """
    raw_values = reduce(
        DataFrame.union,
        (table.select("postcode", *value_columns).dropna() for table in tables),
    )
    counts = raw_values.groupBy("postcode", *value_columns).count()
    return filter_not_null(
        counts.select(
            postcodes.pc6(col("postcode")).alias("pc6"), *value_columns, "count"
        ),
        "pc6",
    )


def _normalize_text(column: str) -> Column:
    return text.placeholder_to_null(text.normalize(column))
