"""Record linkage features for learning from labelled pairs whether a directory entry matches a lookup hit."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    col,
    concat,
    regexp_replace,
    struct,
    substring_index,
    xxhash64,
)

from placefill.functions import contacts, postcodes, similarity, streets, text
from placefill.learning.classifier import threshold_features, categorical_feature
from placefill.operators.lookup import Lookup
from placefill.operators.sizing import spread

_SIMILARITY_THRESHOLDS = (0.0, 0.2, 0.35, 0.5, 0.65, 0.8, 0.95)


def examples(pairs: DataFrame, entries: DataFrame, lookups: DataFrame) -> DataFrame:
    """Add comparison features (``traits``) and a hash of the compared fields (``cells``) to each pair.

    ``entry_id`` and ``line_id`` are used only as join keys. A missing row is treated as all nulls.
    """
    joined = spread(pairs, *pairs.columns)
    joined = _join_pair_side(
        joined, entries.withColumnRenamed("contact", "phone"), "entry_id", "_ours"
    )
    joined = _join_pair_side(joined, lookups, "line_id", "_theirs")
    entry, hit = col("_ours"), col("_theirs")

    def field_pair(field: str) -> tuple[Column, Column]:
        return entry[field], hit[field]

    similarities = {
        "name_edits": similarity.edit_similarity(*field_pair("name")),
        "name_trigrams": similarity.jaccard(
            *map(similarity.trigrams, field_pair("name"))
        ),
        "street_edits": similarity.edit_similarity(*field_pair("street")),
    }
    exact_matches = {
        field: entry[field] == hit[field]
        for field in ("pc6", "house_number", "town", "phone")
    }
    exact_matches["area"] = postcodes.area(entry["pc6"]) == postcodes.area(hit["pc6"])
    exact_matches["address"] = exact_matches["pc6"] & exact_matches["house_number"]
    features = concat(
        *(
            threshold_features(name, col(name), _SIMILARITY_THRESHOLDS)
            for name in similarities
        ),
        *(
            categorical_feature(f"same_{name}", is_equal)
            for name, is_equal in exact_matches.items()
        ),
        categorical_feature(
            "name_inside",
            entry["name"].contains(hit["name"]) | hit["name"].contains(entry["name"]),
        ),
    )
    return joined.withColumns(similarities).select(
        *pairs.columns, features.alias("traits"), xxhash64(entry, hit).alias("cells")
    )


def _join_pair_side(
    pairs: DataFrame, records: DataFrame, join_key: str, output_col: str
) -> DataFrame:
    lookup = Lookup.build(
        records.select(join_key, "postcode", "name", "street", "town", "phone"),
        join_key,
    )
    return lookup.attach(pairs).select(
        *pairs.columns, _comparison_fields().alias(output_col)
    )


def _comparison_fields() -> Column:
    def clean_text(value: Column) -> Column:
        return text.empty_to_null(
            regexp_replace(text.placeholder_to_null(value), r"[^\p{L}\p{N} ]", "")
        )

    return struct(
        postcodes.pc6(col("postcode")).alias("pc6"),
        clean_text(text.normalize("name")).alias("name"),
        streets.extract_street_name("street").alias("street"),
        streets.house_number("street").alias("house_number"),
        # Lookups store only the last word of a town name.
        substring_index(clean_text(text.normalize("town")), " ", -1).alias("town"),
        contacts.phone("phone").alias("phone"),
    )
