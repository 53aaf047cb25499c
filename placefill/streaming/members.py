"""Streaming jobs that process member directory searches."""

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array, col, explode, expr

from placefill.functions import member_fields, times
from placefill.jobs.result import JobResult, finish_job
from placefill.plans import lookups, members, pages
from placefill.settings import MEMBER_SITE, Site
from placefill.sources import inputs
from placefill.sources.stored_tables import KeyedTable
from placefill.streaming.runner import Pace, read_parquet_stream, run, run_foreach_batch

# A member page matches a search if it was fetched within this many seconds after the search.
FOLLOW_UP_SECONDS = 600


def track_lookup_state(
    spark: SparkSession, arriving: str, store: str, pace: Pace = Pace()
) -> JobResult:
    """Upsert the latest lookup result per postcode into ``store/postcodes``. Later errors do not overwrite it."""
    state_df = lookups.get_latest_state_per_postcode(
        inputs.standardize_lookups(
            read_parquet_stream(spark, arriving, inputs.LOOKUPS_SCHEMA, pace)
        )
    )
    table = KeyedTable(spark, f"{store}/postcodes", "pc6")
    metrics = run_foreach_batch(
        state_df,
        "update",
        lambda updates_df, _batch_id: table.upsert(updates_df),
        store,
        pace,
    )
    return finish_job("track_lookup_state", table.read(), **metrics)


def pair_searches_with_members(
    spark: SparkSession,
    arriving_searches: str,
    arriving_pages: str,
    store: str,
    pace: Pace = Pace(),
    max_lateness: str = "",
    site: Site = MEMBER_SITE,
) -> JobResult:
    """Join each search to fetches of its first result in the next ten minutes and append to ``store/pairs``.

    By default there is no watermark: state is retained indefinitely for both streams, so late data is never dropped.
    If the sources guarantee a maximum delay, such as '30 days', set ``max_lateness`` so Spark can evict older state.
    """

    def deduplicate(df: DataFrame, id_col: str, event_time_col: str) -> DataFrame:
        df = _deduplicate_within_batches(df)
        return (
            df.withWatermark(event_time_col, max_lateness) if max_lateness else df
        ).dropDuplicates([id_col, event_time_col])

    results_df = members.parse_search_results(
        read_parquet_stream(spark, arriving_searches, inputs.SEARCHES_SCHEMA, pace),
        site,
    )
    searches_df = deduplicate(
        results_df.filter(col("outcome") == "link").drop("outcome"),
        "search_id",
        "searched_at",
    )
    details_df = members.details(
        pages.filter_successful_fetches(
            read_parquet_stream(spark, arriving_pages, inputs.FETCHES_SCHEMA, pace)
        )
    )
    fetches_df = deduplicate(
        details_df.select("fetch_id", "url", "fetched_at", "name", "postcode"),
        "fetch_id",
        "fetched_at",
    )

    pairs_df = _join_searches_to_fetches(searches_df, fetches_df)
    metrics = run(
        spark,
        pairs_df.writeStream.format("parquet").option("path", f"{store}/pairs"),
        store,
        pace,
    )
    return finish_job(
        "pair_searches_with_members",
        spark.read.schema(pairs_df.schema).parquet(f"{store}/pairs"),
        **metrics,
    )


def _join_searches_to_fetches(
    searches_df: DataFrame, fetches_df: DataFrame
) -> DataFrame:
    # Adding a ten-minute time bucket to the join key reduces skew from popular members and limits each
    # search to fetches in the same bucket or the next.
    time_bucket = times.period_number("searched_at", FOLLOW_UP_SECONDS)
    window_end = col("searched_at") + expr(f"INTERVAL {FOLLOW_UP_SECONDS} SECONDS")
    join_condition = (
        (col("url") == col("member_url"))
        & (col("fetch_period") == col("search_period"))
        & col("fetched_at").between(col("searched_at"), window_end)
    )
    postcode_matches = member_fields.agrees(col("postcode"), col("search_text"))
    return (
        searches_df.withColumn(
            "search_period", explode(array(time_bucket, time_bucket + 1))
        )
        .join(
            fetches_df.withColumn(
                "fetch_period", times.period_number("fetched_at", FOLLOW_UP_SECONDS)
            ),
            join_condition,
        )
        .select(
            "search_id",
            "fetch_id",
            "search_text",
            "name",
            "postcode",
            postcode_matches.alias("agrees"),
        )
    )


def _deduplicate_within_batches(df: DataFrame) -> DataFrame:
    """Drop duplicate rows within each Arrow batch.

    Streaming ``dropDuplicates`` has no map-side aggregation, so all duplicates of a hot key would shuffle to one task.
    """

    def deduplicate_batches(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield from pa.table(batch).group_by(
                batch.schema.names, use_threads=False
            ).aggregate([]).to_batches()

    return df.mapInArrow(deduplicate_batches, df.schema)
