"""Location postcode statistics computed with sketches whose size is independent of the row count."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    broadcast,
    col,
    collect_list,
    count,
    explode,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    inline,
    lit,
    struct,
)

from placefill.functions import times
from placefill.operators.filters import filter_not_null

# 2^15 HyperLogLog registers: at most 32 kB per period, and a standard error of 0.6%.
SKETCH_BITS = 15

HEAVY_HITTER_SHARE = 0.005
MIN_HEAVY_HITTER_SHARE = 0.001


def build_monthly_sketches(loads: DataFrame) -> DataFrame:
    """Build a mergeable HyperLogLog sketch of the distinct Dutch postcodes in each UTC month.

    Output columns: ``period, location_rows, sketch``.
    """
    return (
        filter_not_null(loads, "pc6")
        .groupBy(times.month_start("loaded_at").alias("period"))
        .agg(
            count("*").alias("location_rows"),
            hll_sketch_agg("pc6", SKETCH_BITS).alias("sketch"),
        )
        .withColumn("period", times.month_label("period"))
    )


def estimate_distinct_postcodes(sketches: DataFrame) -> DataFrame:
    """Estimate distinct postcode counts per period and overall ('all'), using only the sketches."""
    return (
        sketches.withColumn("period", explode(array("period", lit("all"))))
        .groupBy("period")
        .agg(
            F.sum("location_rows").alias("location_rows"),
            hll_sketch_estimate(hll_union_agg("sketch")).alias("postcodes"),
        )
    )


def find_heavy_hitter_postcodes(
    loads: DataFrame, min_share: float = HEAVY_HITTER_SHARE
) -> DataFrame:
    """Return exact row counts for postcodes that make up at least ``min_share`` of the rows with a valid postcode.

    The first pass finds candidates using a fixed number of counters per task, with no false negatives.
    The second pass counts only those candidates. Neither pass shuffles more than one row per counter.
    """
    if not MIN_HEAVY_HITTER_SHARE <= min_share <= 1:
        raise ValueError(
            f"The share must be from {MIN_HEAVY_HITTER_SHARE} to 1, not {min_share}"
        )
    valid_rows = filter_not_null(loads.select("pc6"), "pc6")
    # There are at most 2 / min_share six-character candidates, which bounds the broadcast and collect_list below.
    candidates = valid_rows.freqItems(["pc6"], min_share / 2).select(
        explode("pc6_freqItems").alias("survivor")
    )
    counts = (
        valid_rows.join(broadcast(candidates), col("pc6") == col("survivor"), "left")
        .groupBy(col("survivor").alias("pc6"))
        .agg(count("*").alias("location_rows"))
    )
    counts_array = collect_list(struct("pc6", "location_rows"))
    return (
        counts.agg(counts_array.alias("counts"), F.sum("location_rows").alias("all"))
        .select("all", inline("counts"))
        .filter(
            col("pc6").isNotNull() & (col("location_rows") / col("all") >= min_share)
        )
        .drop("all")
    )
