"""Features and labels for predicting which postcodes have a member, based on past searches."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_set,
    concat,
    count,
    count_if,
    explode,
    isnull,
    lit,
    pmod,
    regexp_extract_all,
    sort_array,
    xxhash64,
)

from placefill.functions import lookup_status, postcodes, text
from placefill.learning.classifier import NUM_FEATURES, threshold_features, traits
from placefill.plans import directory
from placefill.plans import lookups as lookup_plans
from placefill.sources.scratch import materialize

_WORD = r"\p{L}{3,}"
_COUNT_THRESHOLDS = (1, 2, 3, 5, 10)
_TRAFFIC_THRESHOLDS = (10, 100, 1_000, 10_000, 100_000)
_SHARE_THRESHOLDS = (0.1, 0.3, 0.5)


def examples(loads: DataFrame, entries: DataFrame) -> DataFrame:
    """Build ``pc6, traits`` for each location postcode from its loads and directory entries, never its lookups.

    Each table is scanned once and reduced to its distinct names per postcode. Each word in those names is a feature.
    """
    non_blank_counts = {
        f"with_{name}": count_if(~text.is_blank(name)) for name in ("name", "phone")
    }
    aggregations = {"loads": count("*"), **non_blank_counts}
    load_counts = loads.groupBy("postcode", "name").agg(
        *(expr.alias(name) for name, expr in aggregations.items())
    )
    load_names = directory.with_business_key(
        load_counts.withColumn("pc6", postcodes.pc6(col("postcode")))
    )
    directory_names = (
        directory.with_business_key(entries).select(*directory.BUSINESS_KEY).distinct()
    )
    names = materialize(
        load_names.drop("postcode", "name").unionByName(
            directory_names, allowMissingColumns=True
        )
    )
    is_directory_entry = isnull("loads")

    # Hash words before collecting them to bound the row size, even for heavily skewed postcodes.
    word_hashes = (
        names.withColumn("word", explode(regexp_extract_all("name_key", lit(_WORD), 0)))
        .groupBy("pc6")
        .agg(
            sort_array(
                collect_set(
                    pmod(xxhash64(is_directory_entry, "word"), lit(NUM_FEATURES))
                )
            ).alias("words")
        )
    )
    features = concat(
        threshold_features("businesses", col("businesses"), _COUNT_THRESHOLDS),
        traits("word", col("words")),
        threshold_features("loads", col("loads"), _TRAFFIC_THRESHOLDS),
        *(
            threshold_features(name, col(name) / col("loads"), _SHARE_THRESHOLDS)
            for name in non_blank_counts
        ),
    )
    return (
        names.groupBy("pc6")
        .agg(
            count_if(is_directory_entry).alias("businesses"),
            *(F.sum(name).alias(name) for name in aggregations),
        )
        .dropna(subset="loads")
        .join(word_hashes, "pc6", "left")
        .select("pc6", features.alias("traits"))
    )


def labels(lookups: DataFrame) -> DataFrame:
    """Return ``pc6, label``: true for postcodes with a hit, false for those with only misses."""
    hits = lookup_plans.one_per_postcode(lookups).select(
        "pc6", lit(True).alias("label")
    )
    misses = lookups.filter(lookup_status.is_miss(col("name"))).select(
        "pc6", lit(False)
    )
    return hits.union(misses).groupBy("pc6").agg(F.max("label").alias("label"))
