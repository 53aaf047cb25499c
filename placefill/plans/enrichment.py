"""Enrich locations from the business and member directories. Each input row appears exactly once in the output."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, col, isnotnull, struct, when

from placefill.functions import columns, postcodes, text
from placefill.operators.as_of import as_of_join
from placefill.operators.lookup import Lookup
from placefill.plans import directory
from placefill.plans import lookups as lookup_plans
from placefill.sources import formats, inputs

DIRECTORY_VALUE_COLUMNS = ("name", "street", "town", "kvk_nummer")


def select_directory_values(top_entries: DataFrame, *extra_columns: str) -> DataFrame:
    """Select ``pc6`` and the values of the top-ranked entries, prefixing each value column with ``dir_``."""
    return top_entries.select(
        "pc6",
        *(
            col(name).alias(f"dir_{name}")
            for name in (*extra_columns, *DIRECTORY_VALUE_COLUMNS)
        ),
    )


def select_lookup_values(hits: DataFrame) -> DataFrame:
    """Select ``pc6`` and the values of its chosen hit, packed into a ``lookup`` struct."""
    return hits.select("pc6", struct(*lookup_plans.VALUE_COLUMNS).alias("lookup"))


def with_directory(locations: DataFrame, directory_lookup: Lookup) -> DataFrame:
    """Append ``pc6`` and the columns of a lookup built from :func:`select_directory_values` to the locations.

    Location columns that collide with an added column get a suffix to avoid ambiguous names.
    """
    renamed = locations.toDF(
        *columns.make_names_unique(
            locations.columns, taken=directory_lookup.rows.columns
        )
    )
    return directory_lookup.attach(
        renamed.withColumn("pc6", postcodes.pc6(inputs.find_postcode_column(renamed)))
    )


def fill_blanks(locations: DataFrame, hits: Lookup) -> DataFrame:
    """Fill each location's blank name, street, town and phone from the lookup hit for its postcode.

    ``hits`` is built from :func:`select_lookup_values`. Blanks that cannot be filled become null; other values
    are unchanged. The company number column, if present, has its float suffix removed and nulls replaced by ''.
    """
    target_columns = {
        name: columns.require_column(
            locations.columns, formats.LOCATION_HEADER_KEYWORDS[name]
        )
        for name in lookup_plans.VALUE_COLUMNS
    }
    join_key, hit_column = columns.make_names_unique(
        ["_key", "_hit"], taken=locations.columns
    )
    keyed = locations.withColumn(
        join_key, postcodes.lookup_key(inputs.find_postcode_column(locations))
    )
    filled = hits.renamed(pc6=join_key, lookup=hit_column).attach(keyed)
    for name, target in target_columns.items():
        filled = filled.withColumn(
            target,
            coalesce(text.blank_to_null(columns.named(target)), col(hit_column)[name]),
        )
    if kvk_column := columns.find(locations.columns, formats.KVK_HEADER_KEYWORD):
        filled = filled.withColumn(
            kvk_column,
            text.null_to_empty(text.drop_float_suffix(columns.named(kvk_column))),
        )
    return filled.drop(join_key, hit_column)


def build_combined_lookup(entries: DataFrame, lookups: DataFrame) -> Lookup:
    """Combine both directories into one postcode lookup, with blanks as null, so locations need only one join."""
    directory_values = select_directory_values(
        directory.deduplicate_by_postcode(entries)
    )
    lookup_values = select_lookup_values(lookup_plans.one_per_postcode(lookups))
    return Lookup.build(
        directory_values.join(lookup_values, "pc6", "full").select(
            "pc6", *_directory_columns(), *_lookup_columns()
        ),
        "pc6",
    )


def resolve_best_values(enriched: DataFrame, hits: DataFrame) -> DataFrame:
    """Join the outputs of :func:`with_directory` and :func:`select_lookup_values`, then apply :func:`best_values`."""
    loads = inputs.standardize_loads(
        enriched, *(f"dir_{name}" for name in DIRECTORY_VALUE_COLUMNS)
    )
    load_columns = (name for name in loads.columns if not name.startswith("dir_"))
    return best_values(
        Lookup.build(hits.select("pc6", *_lookup_columns()), "pc6").attach(
            loads.select(*load_columns, *_directory_columns())
        )
    )


def best_values(rows: DataFrame) -> DataFrame:
    """Coalesce each field to its first non-blank value, in order of precedence: input, directory, lookup.

    ``rows`` are loads with the columns of :func:`build_combined_lookup`. Fields are resolved independently, so
    a row may mix sources; ``name_source`` records the source of the name.
    """
    input_values = {name: col(name) for name in lookup_plans.VALUE_COLUMNS} | {
        "kvk_nummer": text.drop_float_suffix("kvk_nummer")
    }
    has_lookup_key = col("lookup_serves")

    def coalesce_sources(name: str) -> Column:
        directory_fallback = [f"dir_{name}"] if name in DIRECTORY_VALUE_COLUMNS else []
        lookup_fallback = (
            [when(has_lookup_key, col(f"lookup_{name}"))]
            if name in lookup_plans.VALUE_COLUMNS
            else []
        )
        return coalesce(name, *directory_fallback, *lookup_fallback).alias(name)

    cleaned = rows.withColumns(
        {name: text.blank_to_null(value) for name, value in input_values.items()}
    )
    return _with_name_source(cleaned, isnotnull("name")).select(
        "row_id", "pc6", *map(coalesce_sources, input_values), "name_source"
    )


def count_name_sources(loads: DataFrame, combined_lookup: Lookup) -> DataFrame:
    """Count the name sources that :func:`best_values` would assign, pre-aggregating before the join.

    Returns ``pc6, name_source, count``, possibly with several rows per ``pc6``.
    """
    counts = loads.groupBy(
        "postcode", (~text.is_blank("name")).alias("has_name")
    ).count()
    keyed = counts.withColumn("pc6", postcodes.pc6(col("postcode")))
    matched = combined_lookup.only("dir_name", "lookup_name").attach(keyed)
    return _with_name_source(matched, col("has_name")).select(
        "pc6", "name_source", "count"
    )


def join_directory_as_of(loads: DataFrame, entries: DataFrame) -> DataFrame:
    """Join each load to its postcode's top-ranked entry among those exported as of ``loaded_at``."""
    facts = loads.select("row_id", "pc6", "loaded_at")
    joined = as_of_join(
        facts,
        directory.build_winner_history(entries),
        "pc6",
        "loaded_at",
        "exported_at",
    )
    return joined.select(
        "row_id", "pc6", "entry_id", "exported_at", col("name").alias("dir_name")
    )


def _directory_columns() -> list[Column]:
    return [
        text.blank_to_null(col(f"dir_{name}")).alias(f"dir_{name}")
        for name in DIRECTORY_VALUE_COLUMNS
    ]


def _lookup_columns() -> list[Column]:
    return [
        text.blank_to_null(col(f"lookup.{name}")).alias(f"lookup_{name}")
        for name in lookup_plans.VALUE_COLUMNS
    ]


def _with_name_source(rows: DataFrame, has_input_name: Column) -> DataFrame:
    # A valid lookup key always equals pc6, but the lookup key accepts fewer postcode formats.
    has_lookup_key = postcodes.lookup_key(col("postcode")).isNotNull()
    source = (
        when(has_input_name, "own")
        .when(isnotnull("dir_name"), "directory")
        .when(isnotnull("lookup_name") & col("lookup_serves"), "lookup")
        .otherwise("none")
    )
    return rows.withColumn("lookup_serves", has_lookup_key).withColumn(
        "name_source", source
    )
