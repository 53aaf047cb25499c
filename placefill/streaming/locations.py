"""Streaming jobs that process incoming location rows."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from placefill.jobs.result import JobResult, finish_job
from placefill.plans import enrichment
from placefill.plans.locations import aggregate_by_postcode
from placefill.plans.lookups import get_answered_postcodes
from placefill.sources import inputs
from placefill.sources.scratch import materialize
from placefill.sources.stored_tables import AppendTable, KeyedTable
from placefill.streaming.runner import Pace, read_parquet_stream, run_foreach_batch


def enrich_arriving_locations(
    spark: SparkSession,
    arriving: str,
    directory: str,
    lookups: str,
    store: str,
    pace: Pace = Pace(),
) -> JobResult:
    """Enrich incoming locations with the best values from both directories and append them to ``store/enriched``.

    The directories are reduced to one row per postcode once at startup rather than in every batch.
    """
    combined_lookup = enrichment.build_combined_lookup(
        inputs.read_directory(spark, directory), inputs.read_lookups(spark, lookups)
    )
    table = AppendTable(spark, f"{store}/enriched")

    def append_batch(loads: DataFrame, batch_id: int) -> None:
        table.append(enrichment.best_values(combined_lookup.attach(loads)), batch_id)

    metrics = run_foreach_batch(
        _read_load_stream(spark, arriving, pace), "append", append_batch, store, pace
    )
    return finish_job("enrich_arriving_locations", table.read(), **metrics)


def queue_new_postcodes(
    spark: SparkSession, arriving: str, lookups: str, store: str, pace: Pace = Pace()
) -> JobResult:
    """Add each Dutch postcode to ``store/queue`` when it first appears, unless it already has a lookup result.

    The queue itself serves as the deduplication state. Streaming ``dropDuplicates`` would shuffle all rows of
    a skewed postcode to one task, whereas here each task first pre-aggregates its rows to one per postcode.
    """
    answered_postcodes = materialize(
        get_answered_postcodes(inputs.read_lookups(spark, lookups))
    )
    queue = KeyedTable(spark, f"{store}/queue", "pc6")

    def enqueue_batch(loads: DataFrame, _batch_id: int) -> None:
        batch_postcodes = aggregate_by_postcode(loads, row_id=(F.min, "row_id")).select(
            "pc6", "row_id"
        )
        known_postcodes = (
            answered_postcodes.union(queue.read().select("pc6"))
            if queue.version
            else answered_postcodes
        )
        queue.upsert(batch_postcodes.join(known_postcodes, "pc6", "left_anti"))

    metrics = run_foreach_batch(
        _read_load_stream(spark, arriving, pace), "append", enqueue_batch, store, pace
    )
    return finish_job("queue_new_postcodes", queue.read(), **metrics)


def _read_load_stream(spark: SparkSession, folder: str, pace: Pace) -> DataFrame:
    return inputs.standardize_loads(
        read_parquet_stream(spark, folder, inputs.LOCATIONS_SCHEMA, pace)
    )
