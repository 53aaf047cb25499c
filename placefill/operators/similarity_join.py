"""Set similarity joins that find all similar pairs, such as texts with shared trigrams, without a cross join."""

import logging

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_intersect,
    bool_or,
    ceil,
    col,
    collect_list,
    concat,
    count,
    count_if,
    explode,
    explode_outer,
    flatten,
    floor,
    greatest,
    inline,
    least,
    length,
    lit,
    log,
    md5,
    pmod,
    sequence,
    sort_array,
    struct,
    transform,
    unhex,
    when,
    xxhash64,
)

from placefill.functions import arrays, similarity
from placefill.operators.lookup import Lookup
from placefill.operators.sizing import spread
from placefill.sources.scratch import materialize, materialize_measured

# Texts with more trigrams than this are indexed by single trigrams, as they would generate too many pairs.
_PAIRED_TRIGRAMS = 80

# Ratio of the largest to the smallest set size in a size band.
_BAND_WIDTH = 1.25

# Keeps floating-point error from making a filter stricter than the threshold.
_EPSILON = 1e-9

_log = logging.getLogger("placefill")


def trigram_join(
    left: DataFrame, right: DataFrame, threshold: float, pairs_per_task: int = 10**6
) -> DataFrame:
    """Return ``left, right, similarity`` for exactly the pairs with a Jaccard similarity of at least ``threshold``.

    Both inputs have one text column; duplicates and texts shorter than three code points are ignored.

    Candidates are generated by prefix filtering (Wang, Li and Feng, "Can we beat the prefix filtering?", 2012).
    Each text's trigrams are sorted by ascending frequency. If two texts must share k trigrams, their first
    shared trigram occurs before the last k - 1 of each, and their second before the last k - 2. Texts are
    therefore joined only on pairs of their rarest trigrams, so frequent words like 'stal', found in a third of
    all names, generate no candidates. Candidates must also be in compatible size bands. Join keys that would
    still produce more than ``pairs_per_task`` pairs are salted across several tasks. Finally, the exact
    similarity is computed for each candidate pair.
    """
    if not 0 < threshold <= 1:
        raise ValueError(
            f"The threshold must be above 0 and at most 1, not {threshold}"
        )
    combined_df = (
        left.toDF("text")
        .withColumn("is_left", lit(True))
        .union(right.withColumn("is_left", lit(False)))
    )
    text_lookup = Lookup.build(
        combined_df.filter(length("text") >= 3)
        .groupBy("text")
        .agg(
            bool_or("is_left").alias("in_left"),
            bool_or(~col("is_left")).alias("in_right"),
        )
        .withColumn("id", unhex(md5("text"))),
        "id",
    )
    prefixes_df = materialize(_build_prefixes(text_lookup.rows, threshold))
    left_df, right_df = (
        _build_signatures(prefixes_df.filter(side), threshold)
        for side in ("in_left", "in_right")
    )
    left_df, right_df = _salt_skewed_signatures(
        *_add_size_bands(left_df, right_df, threshold), pairs_per_task
    )

    total_size = col("in_left.size") + col("in_right.size")
    required_overlap = total_size * threshold / (1 + threshold) - _EPSILON
    candidates_df = (
        left_df.alias("in_left")
        .join(
            right_df.alias("in_right").hint("merge"),
            ["signature", "our_salt", "their_salt"],
        )
        .filter(
            least("in_left.most_shared", "in_right.most_shared") >= required_overlap
        )
        .select(
            col("in_left.id").alias("left_id"),
            col("in_right.id").alias("right_id"),
            total_size.alias("sizes"),
        )
        .distinct()
    )
    pairs_df, metrics = materialize_measured(candidates_df, candidates=count("*"))
    _log.info("Trigram join: %s", metrics)
    for side in ("left", "right"):
        pairs_df = (
            text_lookup.only("text")
            .renamed(id=f"{side}_id", text=side)
            .attach(pairs_df, "inner")
        )
    overlap = F.size(
        array_intersect(similarity.grams("left", 3), similarity.grams("right", 3))
    )
    jaccard = arrays.bind(overlap, lambda n: n / (col("sizes") - n))
    return pairs_df.select("left", "right", jaccard.alias("similarity")).filter(
        col("similarity") >= threshold
    )


def find_similar_sets(
    sets_df: DataFrame, threshold: float, pairs_per_task: int = 10**6
) -> DataFrame:
    """Return ``left_id, right_id`` for exactly the pairs with a Jaccard similarity of at least ``threshold``.

    ``sets_df`` has a unique ``id`` and an array of distinct ``items``; empty sets never match. ``left_id`` is the
    smaller ID of each pair. Candidates are generated as in :func:`trigram_join`.
    """
    if not 0 < threshold <= 1:
        raise ValueError(
            f"The threshold must be above 0 and at most 1, not {threshold}"
        )
    items_df = sets_df.select(
        "id", F.size("items").alias("size"), explode("items").alias("item")
    )
    rarest_first = sort_array(collect_list(struct("count", "item")))["item"]
    prefixes_df = materialize(
        Lookup.build(items_df.groupBy("item").count(), "item")
        .attach(items_df, "inner")
        .groupBy("id", "size")
        .agg(
            F.slice(rarest_first, 1, col("size") - _min_overlap(threshold) + 2).alias(
                "prefix"
            )
        )
    )
    signatures_df = _build_signatures(prefixes_df, threshold)
    left_df, right_df = _salt_skewed_signatures(
        *_add_size_bands(signatures_df, signatures_df, threshold), pairs_per_task
    )

    required_overlap = (col("in_left.size") + col("in_right.size")) * threshold / (
        1 + threshold
    ) - _EPSILON
    pairs_df = materialize(
        left_df.alias("in_left")
        .join(
            right_df.alias("in_right").hint("merge"),
            ["signature", "our_salt", "their_salt"],
        )
        .filter(
            least("in_left.most_shared", "in_right.most_shared") >= required_overlap
        )
        .select(
            col("in_left.id").alias("left_id"), col("in_right.id").alias("right_id")
        )
        .filter("left_id < right_id")
        .distinct()
    )
    items_lookup = Lookup.build(sets_df.select("id", "items"), "id")
    for side in ("left", "right"):
        pairs_df = items_lookup.renamed(id=f"{side}_id", items=side).attach(
            pairs_df, "inner"
        )
    return pairs_df.filter(similarity.jaccard("left", "right") >= threshold).select(
        "left_id", "right_id"
    )


def _add_size_bands(
    left_df: DataFrame, right_df: DataFrame, threshold: float
) -> tuple[DataFrame, DataFrame]:
    """Hash a size band into each signature: every compatible band on the left, the set's own band on the right."""

    def to_band(size: Column) -> Column:
        return floor(log(_BAND_WIDTH, size))

    min_size = _min_overlap(threshold)
    max_size = floor(
        col("most_shared") * (1 + threshold) / threshold - col("size") + _EPSILON
    )
    left_df = left_df.withColumn(
        "band",
        explode(sequence(to_band(min_size), to_band(greatest(min_size, max_size)))),
    )
    right_df = right_df.withColumn("band", to_band(col("size")))
    return tuple(
        df.withColumn("signature", xxhash64("signature", "band"))
        for df in (left_df, right_df)
    )


def _salt_skewed_signatures(
    left_df: DataFrame, right_df: DataFrame, pairs_per_task: int
) -> tuple[DataFrame, DataFrame]:
    """Add two salt columns to both sides, splitting each skewed signature's pairs into evenly sized buckets."""
    combined_df = left_df.selectExpr("signature", "true AS is_ours").union(
        right_df.selectExpr("signature", "false")
    )
    left_count = count_if("is_ours")
    right_count = count_if(~col("is_ours"))
    stats_df = combined_df.groupBy("signature").agg(
        (left_count.cast("double") * right_count).alias("pairs"),
        ceil(left_count / pairs_per_task**0.5).alias("our_ways"),
        ceil(right_count / pairs_per_task**0.5).alias("their_ways"),
    )
    skew_lookup = Lookup.build(
        stats_df.filter(col("pairs") > pairs_per_task), "signature"
    )

    def add_salts(df: DataFrame, side: str, other_side: str) -> DataFrame:
        return (
            skew_lookup.attach(df)
            .fillna(1, ["our_ways", "their_ways"])
            .withColumn(f"{side}_salt", pmod(xxhash64("id"), f"{side}_ways"))
            .withColumn(
                f"{other_side}_salt",
                explode(sequence(lit(0), col(f"{other_side}_ways") - 1)),
            )
        )

    return add_salts(left_df, "our", "their"), add_salts(right_df, "their", "our")


def _min_overlap(threshold: float) -> Column:
    return ceil(col("size") * threshold - _EPSILON).cast("int")


def _build_prefixes(texts_df: DataFrame, threshold: float) -> DataFrame:
    """Return each text's trigram count and the prefix of rarest trigrams needed to build pair signatures."""
    grams_df = (
        spread(texts_df, "id")
        .withColumn("grams", similarity.trigrams("text"))
        .withColumn("size", F.size("grams"))
        .select(
            "id", "in_left", "in_right", "size", explode_outer("grams").alias("gram")
        )
    )
    frequency_lookup = Lookup.build(grams_df.groupBy("gram").count(), "gram")
    rarest_first = sort_array(collect_list(struct("count", "gram")))["gram"]
    return (
        frequency_lookup.attach(grams_df, "inner")
        .groupBy("id", "in_left", "in_right", "size")
        .agg(
            F.slice(rarest_first, 1, col("size") - _min_overlap(threshold) + 2).alias(
                "prefix"
            )
        )
    )


def _build_signatures(prefixes_df: DataFrame, threshold: float) -> DataFrame:
    """Return ``id, size, signature`` and ``most_shared``, the maximum overlap if this is a pair's first shared signature."""
    prefix, size = col("prefix"), col("size")

    def build_signature(max_overlap: Column, *grams: Column) -> Column:
        return struct(
            xxhash64(*grams).alias("signature"), max_overlap.alias("most_shared")
        )

    def pair_with_preceding(second: Column, index: Column) -> Column:
        return transform(
            F.slice(prefix, 1, index),
            lambda first: build_signature(size - index + 1, first, second),
        )

    pair_signatures = flatten(transform(prefix, pair_with_preceding))
    single_signatures = transform(
        F.slice(prefix, 1, size - _min_overlap(threshold) + 1),
        lambda gram, index: build_signature(size - index, gram),
    )
    # Single-trigram signatures are also needed if one shared trigram suffices, or a match may be too long for pairs.
    needs_singles = (_min_overlap(threshold) < 2) | (
        size >= _PAIRED_TRIGRAMS * threshold
    )
    signatures = concat(
        when(size <= _PAIRED_TRIGRAMS, pair_signatures).otherwise(array()),
        when(needs_singles, single_signatures).otherwise(array()),
    )
    return prefixes_df.select("id", "size", inline(signatures))
