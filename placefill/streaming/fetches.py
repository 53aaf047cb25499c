"""Streaming jobs that process the fetch log of a running crawl."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_count,
    bit_or,
    call_function,
    col,
    floor,
    lit,
    shiftright,
    unix_seconds,
    when,
)

from placefill.functions import times
from placefill.jobs.result import JobResult, finish_job
from placefill.operators.lookup import Lookup
from placefill.plans import companies, pages
from placefill.plans.locations import build_postcode_lookup
from placefill.sources import inputs
from placefill.sources.stored_tables import KeyedTable
from placefill.streaming.runner import Pace, read_parquet_stream, run_foreach_batch

OUTCOMES = ("good", "gone", "throttled", "failed")

# Fetches arrive up to a few weeks late, so a batch touches only the most recent partitions.
_PARTITION_SECONDS = 14 * 24 * 3600


def track_company_records(
    spark: SparkSession, arriving: str, locations: str, store: str, pace: Pace = Pace()
) -> JobResult:
    """Upsert each URL's latest company record into ``store/records``, flagging whether a location has its postcode.

    Pages are parsed before the shuffle, so only the small extracted records are shuffled and kept as state.
    """
    postcode_lookup = build_postcode_lookup(
        inputs.read_loads(spark, locations)
    ).renamed(pc6="postcode")
    successful_fetches = pages.filter_successful_fetches(
        read_parquet_stream(spark, arriving, inputs.FETCHES_SCHEMA, pace)
    )
    latest_records = pages.get_latest_per_url(
        companies.records(successful_fetches).drop("postcode_source")
    ).drop("fetched_at")
    table = KeyedTable(spark, f"{store}/records", "url")

    def upsert_batch(records: DataFrame, _batch_id: int) -> None:
        table.upsert(
            postcode_lookup.flag(postcode_lookup.read_once(records), "in_dataset")
        )

    metrics = run_foreach_batch(latest_records, "update", upsert_batch, store, pace)
    return finish_job("track_company_records", table.read(), **metrics)


def track_fetch_health(
    spark: SparkSession, arriving: str, store: str, pace: Pace = Pace()
) -> JobResult:
    """Maintain counts of good, gone, throttled and failed fetches per UTC hour in ``store/hours``.

    Fetches are deduplicated no matter how late a duplicate arrives, so all IDs must be kept in state.
    They are stored as a bitmap, with one word per 64 consecutive IDs. Setting a bit is idempotent, words are
    partially aggregated before the shuffle, and the state is up to 64 times smaller than a set of IDs.
    """
    bit_offset = col("fetch_id").bitwiseAND(63).cast("int")
    fetches = read_parquet_stream(spark, arriving, inputs.FETCHES_SCHEMA, pace).select(
        times.hour_start("fetched_at").alias("hour_start"),
        shiftright("fetch_id", 6).alias("word"),
        call_function("shiftleft", lit(1).cast("bigint"), bit_offset).alias("bit"),
        _classify_outcome().alias("outcome"),
    )
    bitmaps = fetches.groupBy("hour_start", "word").agg(
        *(
            bit_or(when(col("outcome") == name, col("bit")).otherwise(0)).alias(name)
            for name in OUTCOMES
        )
    )
    period = floor(unix_seconds("hour_start") / _PARTITION_SECONDS)
    bitmap_table = KeyedTable(
        spark, f"{store}/words", "hour_start", "word", partition=period
    )
    hourly_table = KeyedTable(spark, f"{store}/hours", "hour_start")

    def update_hourly_counts(changed_bitmaps: DataFrame, _batch_id: int) -> None:
        upserted_df = bitmap_table.upsert(
            changed_bitmaps.withColumn("period", period)
            .hint("rebalance", "period")
            .drop("period")
        )
        affected_hours = Lookup.build(
            upserted_df.select("hour_start").distinct(), "hour_start"
        )
        counts = {name: F.sum(bit_count(name)) for name in OUTCOMES}
        hourly_table.upsert(
            affected_hours.attach(
                bitmap_table.read_around(affected_hours.rows), "left_semi"
            )
            .groupBy("hour_start")
            .agg(
                sum(counts.values()).alias("fetches"),
                *(count.alias(name) for name, count in counts.items()),
            )
        )

    metrics = run_foreach_batch(bitmaps, "update", update_hourly_counts, store, pace)
    return finish_job("track_fetch_health", hourly_table.read(), **metrics)


def _classify_outcome() -> Column:
    status = col("http_status")
    return (
        when(pages.is_successful_fetch(), "good")
        .when(status.isin(*pages.GONE_STATUSES), "gone")
        .when(status == pages.THROTTLED_STATUS, "throttled")
        .otherwise("failed")
    )
