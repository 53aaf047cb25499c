"""Enrichment coverage and load volume reports. Locations are aggregated by postcode before any join."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_distinct,
    desc,
    lit,
    row_number,
    struct,
    when,
    zeroifnull,
)

from placefill.functions import postcodes, text, times
from placefill.operators.lookup import Lookup
from placefill.plans import directory, enrichment, locations
from placefill.plans import lookups as lookup_plans
from placefill.sources.scratch import materialize

TOP_POSTCODES = 10


def source_agreement(entries: DataFrame, lookups: DataFrame) -> DataFrame:
    """Report which sources contain each postcode and whether their deduplicated records agree.

    An agreement flag is null when either source has no value for that field.
    """

    def pack_record(df: DataFrame, alias: str) -> DataFrame:
        return df.select("pc6", struct("name", "street", "town").alias(alias))

    directory_record = col("listed")
    lookup_record = col("member")

    def compare_field(field: str) -> Column:
        left, right = (
            text.placeholder_to_null(text.normalize(row[field]))
            for row in (directory_record, lookup_record)
        )
        return (left == right).alias(f"{field}_agrees")

    joined = pack_record(directory.deduplicate_by_postcode(entries), "listed").join(
        pack_record(lookup_plans.one_per_postcode(lookups), "member"), "pc6", "full"
    )
    return joined.select(
        "pc6",
        when(lookup_record.isNull(), "directory")
        .when(directory_record.isNull(), "lookup")
        .otherwise("both")
        .alias("known_to"),
        directory_record["name"].alias("dir_name"),
        lookup_record["name"].alias("lookup_name"),
        *map(compare_field, ("name", "street", "town")),
    )


def coverage_by_area(
    loads: DataFrame, entries: DataFrame, lookups: DataFrame
) -> DataFrame:
    """Count location rows by name source for each four-digit postcode area."""
    source_columns = {
        "own": "from_own",
        "directory": "from_directory",
        "lookup": "from_lookup",
        "none": "unnamed",
    }
    source_counts = enrichment.count_name_sources(
        loads, enrichment.build_combined_lookup(entries, lookups)
    )
    area_counts = source_counts.groupBy(
        coalesce(postcodes.area("pc6"), lit("other")).alias("area")
    ).agg(
        F.sum("count").alias("location_rows"),
        count_distinct("pc6").alias("postcodes"),
        *(
            F.sum(when(col("name_source") == source, col("count")).otherwise(0)).alias(
                name
            )
            for source, name in source_columns.items()
        ),
    )
    return area_counts.withColumn(
        "named_share", (col("location_rows") - col("unnamed")) / col("location_rows")
    )


def unmatched_postcodes(
    loads: DataFrame, entries: DataFrame, lookups: DataFrame
) -> DataFrame:
    """Return location postcodes missing from both directories, with load statistics and lookup counts."""
    load_stats = locations.aggregate_by_postcode(
        loads,
        unnamed_rows=(F.sum, text.is_blank("name").cast("int")),
        last_loaded_at=(F.max, "loaded_at"),
    )
    known_keys = (
        entries.select("pc6")
        .union(lookup_plans.one_per_postcode(lookups).select("pc6"))
        .distinct()
    )
    lookup_counts = lookups.groupBy("pc6").agg(count("*").alias("lookups"))
    return (
        load_stats.join(lookup_counts, "pc6", "left")
        .join(known_keys, "pc6", "left_anti")
        .fillna({"lookups": 0})
    )


def build_load_rollup(loads: DataFrame, entries: DataFrame) -> DataFrame:
    """Aggregate loads, weight and postcodes by province file and UTC month, with file subtotals and a grand total."""
    monthly_loads = materialize(
        loads.groupBy("pc6", times.month_start("loaded_at").alias("month")).agg(
            count("*").alias("loads"), F.sum("weight_kg").alias("weight_kg")
        )
    )
    file_lookup = Lookup.build(
        directory.deduplicate_by_postcode(entries).select("pc6", "file_name"), "pc6"
    )
    labelled = file_lookup.attach(monthly_loads).withColumns(
        {
            "file_name": coalesce("file_name", lit("unmatched")),
            "load_month": times.month_label("month"),
        }
    )
    aggs = [
        zeroifnull(F.sum("loads")).alias("loads"),
        zeroifnull(F.sum("weight_kg")).alias("weight_kg"),
        count_distinct("pc6").alias("postcodes"),
    ]
    grouped = labelled.groupingSets(
        [["file_name", "load_month"], ["file_name"]], "file_name", "load_month"
    ).agg(*aggs)
    # Aggregate the grand total separately so that its row exists even when the input is empty.
    level = (
        when(col("file_name").isNull(), "total")
        .when(col("load_month").isNull(), "file")
        .otherwise("month")
    )
    all_levels = grouped.unionByName(monthly_loads.agg(*aggs), allowMissingColumns=True)
    return all_levels.select(level.alias("level"), "*").fillna("all")


def get_top_postcodes(
    loads: DataFrame, entries: DataFrame, top_n: int = TOP_POSTCODES
) -> DataFrame:
    """Return the ``top_n`` matched postcodes by load count for each province file."""
    load_stats = locations.aggregate_by_postcode(
        loads, weight_kg=(F.sum, zeroifnull("weight_kg"))
    )
    matched = load_stats.withColumnRenamed("location_rows", "loads").join(
        directory.deduplicate_by_postcode(entries), "pc6"
    )
    # Spark applies the top-N limit within each task before this window's shuffle.
    position = row_number().over(
        Window.partitionBy("file_name").orderBy(desc("loads"), "pc6")
    )
    ranked = matched.select(
        "file_name", position.alias("position"), "pc6", "name", "loads", "weight_kg"
    )
    return ranked.filter(col("position") <= top_n)
