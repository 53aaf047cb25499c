"""Crawl the stored pages of the business directory and write the businesses as directory files."""

from collections.abc import Sequence
from functools import partial

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql.functions import (
    col,
    concat_ws,
    count,
    count_if,
    md5,
    regexp_replace,
    substring,
    when,
)

from placefill.errors import InputError
from placefill.functions import urls
from placefill.functions.provinces import Provinces
from placefill.jobs.result import JobResult, finish_job
from placefill.operators.lookup import Lookup
from placefill.plans import crawl_audit, crawl_exports
from placefill.plans import inbox as inbox_plans
from placefill.plans.crawl import Crawl, filter_within_two_hops
from placefill.plans.locations import build_postcode_lookup
from placefill.session import run_concurrently
from placefill.settings import DIRECTORY_SITE, Site
from placefill.sources import inputs, outputs
from placefill.sources.scratch import materialize, materialize_measured

_CRLF = "\r\n"


def crawl_roots(
    spark: SparkSession,
    pages: str,
    roots: str,
    locations: str,
    output: str,
    site: Site = DIRECTORY_SITE,
) -> JobResult:
    """Crawl from every root and write the businesses whose postcode matches a location.

    ``roots`` is a table with a ``root_url`` column. Each root is written to a folder under ``output/records``,
    and ``output/status`` maps roots to folders. A root with no stored page is reported as an error without
    stopping the others.
    """
    known_postcodes = _load_known_postcodes(spark, locations)
    crawl = Crawl.read(
        inputs.read_pages(spark, pages),
        inputs.read_runs(spark, roots),
        site,
        known_postcodes,
    )
    records_df = crawl_exports.get_businesses_per_root(crawl)

    folder = _folder_name(col("root_url"))
    written_count, failed_count = _publish(
        records_df.withColumn("root", folder),
        crawl.roots.withColumn("root", folder),
        "root",
        output,
    )
    error = (
        f"{failed_count} roots have no stored page; see {output}/status"
        if failed_count
        else None
    )
    metrics = {
        "postcodes_loaded": known_postcodes.count,
        "records_written": written_count,
        "failed_roots": failed_count,
    }
    return finish_job("crawl_roots", records_df, error, **metrics)


def crawl_runs(
    spark: SparkSession,
    pages: str,
    runs: str,
    locations: str,
    spellings: str,
    output: str,
    site: Site = DIRECTORY_SITE,
) -> JobResult:
    """Run a table of crawl requests, each with its own options, sharing page processing across runs.

    Each run is written to a folder under ``output/records``. A run with no stored root page is marked as failed
    in ``output/status`` without stopping the others.
    """
    known_postcodes = _load_known_postcodes(spark, locations)
    runs_df = inputs.read_runs(spark, runs)
    crawl = Crawl.read(inputs.read_pages(spark, pages), runs_df, site, known_postcodes)
    records_df = crawl_exports.get_businesses_per_run(
        crawl, runs_df, inputs.read_provinces(spark, spellings)
    )

    status_df = Lookup.build(crawl.roots, "root_url").attach(
        runs_df.select("run_id", "root_url")
    )
    written_count, failed_count = _publish(records_df, status_df, "run_id", output)
    error = (
        f"{failed_count} runs failed for lack of a root page; see {output}/status"
        if failed_count
        else None
    )
    metrics = {
        "postcodes_loaded": known_postcodes.count,
        "records_written": written_count,
        "failed_runs": failed_count,
    }
    return finish_job("crawl_runs", records_df, error, **metrics)


def crawl_one(
    spark: SparkSession,
    pages: str,
    root_url: str,
    locations: str,
    spellings: str,
    output: str,
    provinces: str = "",
    max_places: int = 0,
    no_dataset_filter: bool = False,
    site: Site = DIRECTORY_SITE,
) -> JobResult:
    """Crawl from one root and write one directory file.

    ``provinces`` is a comma-separated list of province headings to filter places by. ``max_places`` limits
    the number of fetched places; 0 means no limit. ``no_dataset_filter`` also keeps unknown postcodes.
    """
    known_postcodes = _load_known_postcodes(spark, locations)
    run_df = materialize(
        spark.createDataFrame(
            [(1, root_url, provinces, max_places, no_dataset_filter)],
            inputs.RUNS_SCHEMA,
        )
    )
    crawl = Crawl.read(
        filter_within_two_hops(inputs.read_pages(spark, pages), run_df, site),
        run_df,
        site,
        known_postcodes,
    )
    if crawl.roots.filter("root_found").isEmpty():
        raise InputError(f"No stored page for the root {root_url}")
    records_df = materialize(
        crawl_exports.get_businesses_per_run(
            crawl, run_df, inputs.read_provinces(spark, spellings)
        ).drop("run_id")
    )
    written_count = outputs.write_directory_csv(
        records_df.orderBy("line_no"), output, line_end=_CRLF
    )
    return finish_job(
        "crawl_one",
        records_df,
        postcodes_loaded=known_postcodes.count,
        records_written=written_count,
    )


def crawl_provinces(
    spark: SparkSession,
    pages: str,
    roots: str,
    locations: str,
    spellings: str,
    output: str,
    provinces: str = "",
    site: Site = DIRECTORY_SITE,
) -> JobResult:
    """Write one directory file per province, ``output/<province>_manege.csv``, as input for the enrichment.

    ``provinces`` is a comma-separated list of provinces to write (default: all). Their files are overwritten,
    with only a header if no businesses remain. Files for other provinces are left unchanged.
    """
    known_postcodes = _load_known_postcodes(spark, locations)
    province_lookup = inputs.read_provinces(spark, spellings)
    selected_provinces = _resolve_provinces(province_lookup, provinces)
    crawl = Crawl.read(
        inputs.read_pages(spark, pages),
        inputs.read_runs(spark, roots),
        site,
        known_postcodes,
    )
    # Sort by file name before materializing, so each write below skips the other provinces' row groups.
    records_df = materialize(
        crawl_exports.get_businesses_per_province(
            crawl, province_lookup, selected_provinces
        ).sortWithinPartitions("file_name")
    )

    def write_province_file(file_name: str) -> int:
        province_df = records_df.filter(col("file_name") == file_name).orderBy(
            "line_no"
        )
        return outputs.write_directory_csv(
            province_df, f"{output}/{file_name}", line_end=_CRLF
        )

    file_names = sorted(
        {crawl_exports.province_file_name(province) for province in selected_provinces}
    )
    written_counts = dict(
        zip(
            file_names,
            run_concurrently(
                spark, (partial(write_province_file, name) for name in file_names)
            ),
            strict=True,
        )
    )
    return finish_job(
        "crawl_provinces",
        records_df,
        postcodes_loaded=known_postcodes.count,
        records_written=written_counts,
    )


def crawl_key_lists(
    spark: SparkSession,
    pages: str,
    roots: str,
    inbox: str,
    output: str,
    site: Site = DIRECTORY_SITE,
) -> JobResult:
    """Find the businesses on the postcodes of each delivered ``*_postcodes.csv`` list, over all roots.

    Each list's file is a folder under ``output/records``, with just a header if nothing matches. ``output/lists``
    has each list's numbers of postcodes and records, and ``output/status`` the roots. Lists without a header and
    roots without a page are reported as errors; the others finish.
    """
    files_df = inputs.read_inbox(spark, inbox)
    keys_df = materialize(
        inbox_plans.explode_key_lists(files_df)
        .select("file_id", "pc6")
        .distinct()
        .dropna()
    )
    requested_postcodes = Lookup.build(keys_df.select("pc6").distinct(), "pc6")
    crawl = Crawl.read(
        inputs.read_pages(spark, pages),
        inputs.read_runs(spark, roots),
        site,
        requested_postcodes,
    )
    records_df = materialize(crawl_exports.get_businesses_per_key_list(crawl, keys_df))

    lists_df = inbox_plans.parse_key_lists(files_df).select(
        "file_id", "file_name", (col("header_line") > 0).alias("has_header")
    )
    for metric_name, df in (
        ("postcodes_loaded", keys_df),
        ("records_written", records_df),
    ):
        lists_df = lists_df.join(
            df.groupBy("file_id").agg(count("*").alias(metric_name)), "file_id", "left"
        ).fillna(0)
    lists_df, metrics = materialize_measured(
        lists_df, lists_without_header=count_if(~col("has_header"))
    )
    valid_lists_df = lists_df.filter("has_header").select("file_id")
    written_count, metrics["failed_roots"], list_count = run_concurrently(
        spark,
        [
            partial(
                outputs.write_directory_files,
                records_df,
                valid_lists_df,
                f"{output}/records",
                _CRLF,
            ),
            partial(_write_status, crawl.roots, output),
            partial(outputs.write_csv, lists_df, f"{output}/lists"),
        ],
    )
    error_summary = "{lists_without_header} lists have no header and {failed_roots} roots no stored page".format(
        **metrics
    )
    error = (
        f"{error_summary}; see {output}/lists and {output}/status"
        if any(metrics.values())
        else None
    )
    return finish_job(
        "crawl_key_lists",
        records_df,
        error,
        lists=list_count,
        records_written=written_count,
        **metrics,
    )


def plan_next_fetches(
    spark: SparkSession,
    pages: str,
    roots: str,
    output: str,
    site: Site = DIRECTORY_SITE,
) -> JobResult:
    """Write the URLs to fetch or retry when resuming a crawl. The result also includes URLs in the ``gone`` state."""
    fetch_log_df = inputs.read_pages(spark, pages)
    if "http_status" not in fetch_log_df.columns:
        raise InputError(
            f"{pages} holds compacted pages; what to fetch next can only be told from the fetch log"
        )
    frontier_df = materialize(
        crawl_audit.build_frontier(
            Crawl.read(fetch_log_df, inputs.read_runs(spark, roots), site), fetch_log_df
        )
    )
    to_fetch_df = frontier_df.filter(col("state") != "gone").select(
        "url", "kind", "state", "attempts"
    )
    return finish_job(
        "plan_next_fetches",
        frontier_df,
        urls_to_fetch=outputs.write_csv(to_fetch_df, output),
    )


def _load_known_postcodes(spark: SparkSession, locations: str) -> Lookup:
    return build_postcode_lookup(inputs.read_loads(spark, locations))


def _resolve_provinces(
    province_lookup: Provinces, province_filter: str
) -> Sequence[str]:
    by_spelling = dict(province_lookup.spellings)
    requested = [
        name.strip().lower() for name in province_filter.split(",") if name.strip()
    ]
    if unknown := [name for name in requested if name not in by_spelling]:
        raise InputError(f"Unknown provinces: {unknown}")
    return sorted({by_spelling[spelling] for spelling in requested or by_spelling})


def _folder_name(url: Column) -> Column:
    """Build a short, readable folder name that is unique to the URL and safe on any file system."""
    safe_slug = substring(regexp_replace(urls.slug(url), "[^a-z0-9]+", "-"), 1, 60)
    return concat_ws("-", safe_slug, substring(md5(url), 1, 16))


def _publish(
    records_df: DataFrame, crawls: DataFrame, partition_col: str, output: str
) -> list[int]:
    """Write each crawl's records and status. Return the counts of written records and failed crawls."""

    def write_files() -> int:
        return outputs.write_directory_files(
            records_df,
            crawls.filter("root_found").select(partition_col),
            f"{output}/records",
            _CRLF,
        )

    return run_concurrently(
        records_df.sparkSession, [write_files, partial(_write_status, crawls, output)]
    )


def _write_status(crawls: DataFrame, output: str) -> int:
    failures = Observation()
    observed_df = crawls.observe(failures, count_if(~col("root_found")).alias("count"))
    status = when(col("root_found"), "done").otherwise("failed: no root page")
    outputs.write_csv(
        observed_df.withColumn("status", status).drop("root_found"), f"{output}/status"
    )
    return failures.get["count"]
