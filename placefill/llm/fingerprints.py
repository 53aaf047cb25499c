"""Weighted SimHash fingerprints and exact Hamming-radius neighbour search using permuted block tables.

When the bits are split into ``radius + 1`` blocks, two fingerprints within the radius match on at least one block.
Each block has a table that uses it as the prefix, and therefore as the shuffle key. Instead of being compared
directly, an oversized bucket is split into further tables over the remaining bits (Manku, Jain and Das Sarma,
"Detecting near-duplicates for web crawling", 2007). Keys thus get longer as the corpus grows and around large
near-duplicate clusters, without missing any pair.
"""

from functools import reduce

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    coalesce,
    col,
    collect_list,
    collect_set,
    count,
    explode,
    expr,
    flatten,
    get,
    lit,
    size,
    sort_array,
    struct,
)

from placefill.functions import columns
from placefill.llm import rows, simhash
from placefill.operators.lookup import Lookup
from placefill.sources.scratch import materialize

RADIUS = 3
BUCKET_SIZE = 512

# Quantization steps per unit of weight, where a single occurrence has weight 1.
_WEIGHT_STEPS = 16


def fingerprint(text: Column, shingle_size: int = 2) -> Column:
    """Compute the 64-bit fingerprint of the full, untruncated text, or 0 if it is null or has no words.

    Terms are shingles of ``shingle_size`` case-folded words. A term that occurs n times has weight ``1 + ln n``, so
    a repeated line cannot dominate. No corpus statistics are used, so stored fingerprints stay comparable.
    """

    def hash_text(text: str) -> int:
        hashes = simhash.shingle_hashes(text.casefold().encode().split(), shingle_size)
        terms, counts = np.unique(hashes, return_counts=True)
        return simhash.compute_simhash(
            terms, np.rint(_WEIGHT_STEPS * (1 + np.log(counts)))
        )

    return simhash.fingerprint_column(text, hash_text)


def neighbours(
    df: DataFrame, radius: int = RADIUS, bucket_size: int = BUCKET_SIZE
) -> DataFrame:
    """Return ``fingerprint, neighbours, n_near`` for each distinct non-null ``fingerprint``.

    ``neighbours`` lists the other fingerprints within the radius in ascending order; its length is bounded by the
    size of the Hamming ball. ``n_near`` counts the other rows within the radius, including identical fingerprints.
    ``bucket_size`` limits how many fingerprints are compared pairwise and does not affect the result.
    """
    counts = (
        df.select("fingerprint")
        .dropna()
        .groupBy("fingerprint")
        .agg(count("*").alias("copies"))
    )
    counts = materialize(counts)
    fingerprint_col = col("fingerprint")

    def is_neighbour(other: Column) -> Column:
        return simhash.distance(fingerprint_col, other["fingerprint"]).between(
            1, radius
        )

    matches = (
        _table_entries(counts, radius, max(bucket_size, 2**radius))
        .groupBy("table", "key")
        .agg(collect_list(struct("fingerprint", "copies")).alias("bucket"))
        .filter(size("bucket") > 1)
        .select(explode("bucket.fingerprint").alias("fingerprint"), "bucket")
        .select("fingerprint", F.filter("bucket", is_neighbour).alias("near"))
        .filter(size("near") > 0)
        .groupBy("fingerprint")
        .agg(sort_array(flatten(collect_set("near"))).alias("near"))
        .withColumn(
            "near",
            F.filter("near", lambda other, i: ~other.eqNullSafe(get("near", i - 1))),
        )
    )
    neighbours_col = coalesce("near", array())
    return counts.join(matches, "fingerprint", "left").select(
        "fingerprint",
        neighbours_col["fingerprint"].alias("neighbours"),
        aggregate(
            neighbours_col["copies"],
            col("copies") - 1,
            lambda total, copies: total + copies,
        ).alias("n_near"),
    )


def with_neighbour_counts(df: DataFrame, radius: int = RADIUS) -> DataFrame:
    """Add the ``n_near`` column from :func:`neighbours`. The input is read twice, so it should be materialized.

    Duplicate rows are preserved and count as each other's neighbours. A null fingerprint has no neighbours.
    Empty input gives empty output, and an existing ``n_near`` column is overwritten.
    """
    counts = neighbours(df, radius).select("fingerprint", "n_near").filter("n_near > 0")
    joined = Lookup.build(counts, "fingerprint").attach(
        rows.wrap_rows(df, fingerprint=col("fingerprint"))
    )
    return rows.unwrap_rows(joined, columns.struct(n_near=coalesce("n_near", lit(0))))


def _table_entries(counts: DataFrame, radius: int, bucket_size: int) -> DataFrame:
    """Replicate each row to all of its buckets. ``table`` is the prefix bitmask and ``key`` the masked fingerprint."""
    entries = _refine_buckets(
        counts.withColumn("table", lit(0).cast("bigint")), [0], radius
    )
    finalized = []
    while True:
        sizes = entries.groupBy("table", "key").count()
        oversized = Lookup.build(
            sizes.filter(col("count") > bucket_size).drop("count"), "table", "key"
        )
        if oversized.count == 0:
            return reduce(DataFrame.unionByName, finalized, entries)
        finalized.append(oversized.attach(entries, "left_anti"))
        tables = oversized.rows.agg(collect_set("table")).first()[0]
        # Deduplicate, since the same blocks chosen in a different order produce the same table.
        entries = materialize(
            _refine_buckets(
                oversized.attach(entries, "left_semi"), tables, radius
            ).distinct()
        )


def _refine_buckets(entries: DataFrame, tables: list[int], radius: int) -> DataFrame:
    map_args = (
        f"{table}L, array({', '.join(f'{mask}L' for mask in _extend_mask(table, radius))})"
        for table in tables
    )
    entries = entries.withColumn(
        "table", explode(expr(f"map({', '.join(map_args)})")[col("table")])
    )
    return entries.withColumn("key", col("fingerprint").bitwiseAND(col("table")))


def _extend_mask(mask: int, radius: int) -> list[int]:
    """Return the mask extended by each of ``radius + 1`` blocks of its unset bits, as signed integers."""
    unset_bits = [bit for bit in range(simhash.BITS) if not mask >> bit & 1]
    blocks = np.array_split(np.int64(1) << np.array(unset_bits), radius + 1)
    return [mask | int(np.bitwise_or.reduce(block)) for block in blocks]
