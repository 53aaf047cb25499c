"""Postcode normalization and data quality profiling for the location table."""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    count_if,
    inline,
    lit,
    struct,
    when,
)

from placefill.functions import columns, postcodes, text
from placefill.operators.filters import filter_not_null
from placefill.operators.lookup import Lookup
from placefill.sources import formats, inputs


def normalize_postcodes(loads: DataFrame) -> DataFrame:
    """Return each row's postcode in the three normalized formats used by the jobs, with its country and ``pc6``."""
    with_country = loads.withColumn(
        "pc_clean", text.null_to_empty(postcodes.normalize_compact("postcode"))
    ).withColumn("pc_type", postcodes.detect_country(col("pc_clean")))
    return with_country.select(
        "row_id",
        "pc_clean",
        postcodes.normalize_spaceless("postcode").alias("pc_norm"),
        postcodes.normalize_for_search("postcode").alias("pc_search"),
        "pc_type",
        when(col("pc_type") == "NL6", col("pc_clean")).alias("pc6"),
    )


def aggregate_by_postcode(
    loads: DataFrame, **aggregations: tuple[Callable[..., Column], Column | str]
) -> DataFrame:
    """Return one row per valid Dutch postcode with its ``location_rows`` count and any extra aggregations.

    Each aggregation pairs ``F.sum``, ``F.min`` or ``F.max`` with a column. Raw postcodes have low cardinality,
    so loads are pre-aggregated by raw value and only the distinct values are normalized.
    """
    aggregations = {"location_rows": (F.sum, lit(1)), **aggregations}
    per_raw_postcode = loads.groupBy("postcode").agg(
        *(
            agg_func(value).alias(name)
            for name, (agg_func, value) in aggregations.items()
        )
    )
    valid = filter_not_null(
        per_raw_postcode.withColumn("pc6", postcodes.pc6(col("postcode"))), "pc6"
    )
    return valid.groupBy("pc6").agg(
        *(agg_func(name).alias(name) for name, (agg_func, _) in aggregations.items())
    )


def build_postcode_lookup(loads: DataFrame) -> Lookup:
    """Build a lookup of the locations' valid Dutch postcodes, for filtering or flagging other rows by ``pc6``."""
    return Lookup.build(aggregate_by_postcode(loads).select("pc6"), "pc6")


def repeats(loads: DataFrame) -> DataFrame:
    """Return each exact duplicate of an earlier row, with the ``first_row_id`` and the number of ``copies``.

    Duplicate entries inflate every count and weight. Rows without a timestamp are ignored, since a location
    may legitimately send the same load again.
    """
    compared_columns = [name for name in loads.columns if name not in ("row_id", "pc6")]
    timestamped = loads.dropna(subset="loaded_at")
    groups = timestamped.groupBy(*compared_columns).agg(
        F.min("row_id").alias("first_row_id"), count("*").alias("copies")
    )
    # Use a struct as the join key: unlike plain columns, its fields are compared null-safely.
    duplicate_groups = groups.filter(col("copies") > 1).select(
        struct(*compared_columns).alias("cells"), "first_row_id", "copies"
    )
    return (
        Lookup.build(duplicate_groups, "cells")
        .attach(
            timestamped.select("row_id", struct(*compared_columns).alias("cells")),
            "inner",
        )
        .filter(col("row_id") > col("first_row_id"))
        .withColumn("pc6", postcodes.pc6(col("cells.postcode")))
        .select(
            "row_id",
            "first_row_id",
            "copies",
            "pc6",
            "cells.loaded_at",
            "cells.weight_kg",
        )
    )


def profile_missing_values(locations: DataFrame) -> DataFrame:
    """Count null, blank and populated values per country and fillable column."""
    keywords = [
        keyword
        for name, keyword in formats.LOCATION_HEADER_KEYWORDS.items()
        if name != "postcode"
    ] + [formats.KVK_HEADER_KEYWORD]
    fillable_columns = dict.fromkeys(
        filter(None, (columns.find(locations.columns, keyword) for keyword in keywords))
    )

    def profile_column(name: str) -> Column:
        column = columns.named(name)
        filled_count = count_if(~text.is_blank(column))
        return struct(
            lit(name).alias("column_name"),
            (count("*") - count(column)).alias("null_cells"),
            (count(column) - filled_count).alias("blank_cells"),
            filled_count.alias("filled_cells"),
        )

    return (
        locations.withColumn(
            "_compact",
            postcodes.normalize_compact(inputs.find_postcode_column(locations)),
        )
        .groupBy(
            coalesce(postcodes.detect_country(col("_compact")), lit("other")).alias(
                "pc_type"
            )
        )
        .agg(array(*map(profile_column, fillable_columns)).alias("counts"))
        .select("pc_type", inline("counts"))
    )
