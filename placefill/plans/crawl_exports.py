"""Build the rows of a crawl's export files: per root, per requested run, per province and per postcode list.

Within each file, businesses are deduplicated to their first visit and lines are numbered in visit order.
"""

from collections.abc import Collection, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import (
    array_contains,
    col,
    concat,
    explode,
    lit,
    md5,
    row_number,
    sort_array,
    to_json,
    translate,
    when,
)

from placefill.errors import InputError
from placefill.functions import columns, text
from placefill.functions.provinces import Provinces
from placefill.operators.lookup import Lookup
from placefill.operators.ordered import first_per_key, with_row_number
from placefill.operators.sizing import spread
from placefill.plans.crawl import Crawl
from placefill.sources import formats
from placefill.sources.scratch import materialize

VISIT_ORDER = ("place_position", "link_rank")
EXPORT_COLUMNS = tuple(formats.DIRECTORY_HEADER)


def get_businesses_per_root(crawl: Crawl) -> DataFrame:
    """Return the businesses with known postcodes reachable from each root, ignoring run options."""
    visits_df = crawl.visits(
        crawl.place_links().drop("heading", "province"), crawl.as_businesses
    )
    return _lines(
        visits_df.filter("in_dataset"), "root_url", VISIT_ORDER, "company_url"
    )


def get_businesses_per_run(
    crawl: Crawl, runs: DataFrame, provinces: Provinces
) -> DataFrame:
    """Return the businesses each run reaches after applying its province list, place limit and postcode filter.

    Runs with the same root and options are deduplicated into a single request, which is computed once.
    """
    options = columns.struct(
        root_url=col("root_url"),
        labels=sort_array(provinces.labels(col("provinces"))),
        max_places=when(col("max_places") > 0, col("max_places")),
        keeps_unknown=col("no_dataset_filter").eqNullSafe(True),
    )
    run_requests_df = runs.select("run_id", options.alias("options")).withColumn(
        "request", md5(to_json("options"))
    )
    requests_df = run_requests_df.select("request", "options.*").distinct()
    fetched_links_df = crawl.as_places.only().attach(
        crawl.place_links(provinces).drop("heading"), "left_semi"
    )
    links_by_root = Lookup.build(fetched_links_df, "root_url")
    # Each window partition holds only the links of one root page.
    place_no = row_number().over(
        Window.partitionBy("request").orderBy("place_position")
    )
    selected_links_df = (
        links_by_root.attach(spread(requests_df, "request"), "inner")
        .filter(col("labels").isNull() | array_contains("labels", col("province")))
        .withColumn("place_no", place_no)
        .filter(col("max_places").isNull() | (col("place_no") <= col("max_places")))
        .select("request", "keeps_unknown", "place_position", "place_url")
    )
    visits_df = crawl.visits(selected_links_df, crawl.as_businesses)
    passes_postcode_filter = col("in_dataset") | (
        col("keeps_unknown") & col("postcode").isNotNull()
    )
    lines_df = _lines(visits_df.filter(passes_postcode_filter), "request", VISIT_ORDER)
    runs_by_request = Lookup.build(run_requests_df.drop("options"), "request")
    return runs_by_request.attach(lines_df, "inner").select(
        "run_id", "line_no", *EXPORT_COLUMNS
    )


def get_businesses_per_key_list(crawl: Crawl, keys: DataFrame) -> DataFrame:
    """Return the businesses matching each postcode list, across all roots.

    ``keys`` contains distinct ``file_id, pc6`` rows. A business's first visit does not depend on the list,
    so visits are deduplicated once for all lists.
    """
    order_by = ("root_url", *VISIT_ORDER)
    visits_df = crawl.visits(
        crawl.place_links().drop("heading", "province"), crawl.as_businesses
    ).filter("in_dataset")
    first_visits_df = _deduplicate_visits(visits_df, [], order_by, "company_url")
    lists_by_postcode = Lookup.build(
        keys.withColumnRenamed("pc6", "postcode"), "postcode"
    )
    matched_df = lists_by_postcode.attach(
        spread(first_visits_df, "company_url"), "inner"
    )
    return _numbered(matched_df, "file_id", order_by, "company_url")


def get_businesses_per_province(
    crawl: Crawl, provinces: Provinces, selected_provinces: Collection[str]
) -> DataFrame:
    """Return the businesses with known postcodes under the selected provinces' headings, across all roots.

    The province comes from the heading, never from the postcode, so a business may appear in several files.
    """
    links_df = (
        crawl.place_links(provinces)
        .drop("heading")
        .filter(col("province").isin(*selected_provinces))
    )
    visits_df = crawl.visits(links_df, crawl.as_businesses).filter("in_dataset")
    file_name = concat(translate("province", "-", "_"), lit(formats.DIRECTORY_SUFFIX))
    return _lines(
        visits_df.withColumn("file_name", file_name),
        "file_name",
        ("root_url", *VISIT_ORDER),
    )


def province_file_name(province: str) -> str:
    """Return the ``file_name`` that :func:`get_businesses_per_province` assigns to a province."""
    if "/" in province:
        raise InputError(f"The province {province!r} cannot be part of a file name")
    return province.replace("-", "_") + formats.DIRECTORY_SUFFIX


def validate_run_labels(runs: DataFrame, provinces: Provinces) -> DataFrame:
    """Return the distinct labels in each run's province list, flagging whether each is a known province."""
    labels_df = runs.select(
        "run_id", explode(provinces.labels(col("provinces"))).alias("label")
    )
    return labels_df.withColumn("known", provinces.is_province(col("label")))


def _lines(
    visits_df: DataFrame, file_col: str, order_by: Sequence[str], *passthrough_cols: str
) -> DataFrame:
    return _numbered(
        _deduplicate_visits(visits_df, [file_col], order_by, *passthrough_cols),
        file_col,
        order_by,
        *passthrough_cols,
    )


def _deduplicate_visits(
    visits_df: DataFrame,
    group_by: Sequence[str],
    order_by: Sequence[str],
    *passthrough_cols: str,
) -> DataFrame:
    keyed_df = visits_df.select(
        *group_by,
        *order_by,
        *passthrough_cols,
        *EXPORT_COLUMNS,
        text.name_key("name").alias("name_key"),
    )
    return materialize(
        first_per_key(keyed_df, [*group_by, "postcode", "name_key"], order_by).drop(
            "name_key"
        )
    )


def _numbered(
    df: DataFrame, file_col: str, order_by: Sequence[str], *passthrough_cols: str
) -> DataFrame:
    return with_row_number(df, [file_col], order_by, "line_no").select(
        file_col, "line_no", *passthrough_cols, *map(_format_cell, EXPORT_COLUMNS)
    )


def _format_cell(name: str) -> Column:
    return text.fill_placeholder(name).alias(name)
