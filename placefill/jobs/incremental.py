"""Incrementally update stored tables from new directory exports, rewriting only the affected data."""

import math
from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, left, lit, when, zeroifnull

from placefill.functions import columns
from placefill.jobs.result import JobResult, finish_job
from placefill.operators.lookup import Lookup
from placefill.plans import directory, enrichment
from placefill.sources import inputs
from placefill.sources.scratch import materialize_measured
from placefill.sources.stored_tables import KeyedTable

_VALUE_COLUMNS = [f"dir_{name}" for name in enrichment.DIRECTORY_VALUE_COLUMNS]


class BusinessStore:
    """Stores one row per business, merged from batches of directory entries.

    A batch is all entries within an ``entry_id`` range. The merged ranges are committed together with the
    rows, so batches can arrive late, be replayed or have different boundaries without double-counting entries.
    """

    def __init__(self, spark: SparkSession, path: str):
        # Partition by first postcode digit: an export covers one province, so it touches few partitions.
        region = left("pc6", lit(1))
        self.businesses = KeyedTable(
            spark, f"{path}/businesses", *directory.BUSINESS_KEY, partition=region
        )
        self.quarantine = KeyedTable(spark, f"{path}/quarantine", "entry_id")

    def merge(self, entries: DataFrame, first_id: int, last_id: int) -> bool:
        """Merge the entries from ``first_id`` to ``last_id`` inclusive. Return False if all were already merged."""
        merged_ranges = self.businesses.note.get("merged_ids", [])
        if any(low <= first_id and last_id <= high for low, high in merged_ranges):
            return False
        batch_df = entries.filter(col("entry_id").between(first_id, last_id))
        for low, high in merged_ranges:
            batch_df = batch_df.filter(~col("entry_id").between(low, high))

        self.quarantine.upsert(
            batch_df.filter(col("pc6").isNull()).withColumn(
                "reason", lit("no valid postcode")
            )
        )
        updates_df = directory.as_businesses(batch_df)
        if self.businesses.version:
            affected_keys = Lookup.build(
                updates_df.select(*directory.BUSINESS_KEY).distinct(),
                *directory.BUSINESS_KEY,
            )
            updates_df = updates_df.unionByName(
                affected_keys.attach(
                    self.businesses.read_around(affected_keys.rows), "left_semi"
                )
            )
        commit_metadata = {
            "merged_ids": _merge_ranges([*merged_ranges, [first_id, last_id]])
        }
        self.businesses.upsert(directory.merge_businesses(updates_df), commit_metadata)
        return True


class EnrichedStore:
    """Stores the enriched locations and the top-ranked directory entry for each postcode."""

    def __init__(self, spark: SparkSession, path: str):
        self.locations = KeyedTable(spark, f"{path}/locations", "row_id")
        self._winners = KeyedTable(spark, f"{path}/winners", "pc6")

    @property
    def exists(self) -> bool:
        return self._winners.version > 0

    def create(self, locations: DataFrame, entries: DataFrame) -> None:
        """Enrich and store all locations."""
        directory_lookup = Lookup.build(_winners(entries), "pc6")
        self.locations.upsert(
            enrichment.with_directory(locations, directory_lookup.only(*_VALUE_COLUMNS))
        )
        self._winners.upsert(directory_lookup.rows)

    def apply(self, entries: DataFrame) -> tuple[DataFrame, int]:
        """Apply entries that now rank first for their postcode. Return the changed location rows and their count.

        The top-ranked entries are committed last, so a retry after a failure between the two upserts rewrites
        the same rows. This is idempotent: previously applied entries never outrank the stored ones.
        """
        current_df = (
            self._winners.read()
            .select("pc6", "dir_rank", "dir_name")
            .toDF("pc6", "old_rank", "old_name")
        )
        should_update = col("old_rank").isNull() | (col("dir_rank") < col("old_rank"))
        updates_lookup = Lookup.build(
            _winners(entries).join(current_df, "pc6", "left").filter(should_update),
            "pc6",
        )

        stored_df = self.locations.read()
        unenriched_df = stored_df.drop(*_VALUE_COLUMNS)
        updated_df, metrics = materialize_measured(
            updates_lookup.attach(unenriched_df, "inner"), count=count("*")
        )
        if updates_lookup.count:
            self.locations.upsert(
                updated_df.select(*map(columns.named, stored_df.columns))
            )
            self._winners.upsert(updates_lookup.rows.drop("old_rank"))
        changes_df = updated_df.select(
            "row_id",
            "pc6",
            when(col("old_rank").isNull(), "added")
            .otherwise("replaced")
            .alias("change"),
            col("old_rank.entry_id").alias("old_entry_id"),
            "old_name",
            col("dir_rank.entry_id").alias("new_entry_id"),
            col("dir_name").alias("new_name"),
        )
        return changes_df, metrics["count"]


def upsert_directory(
    spark: SparkSession, entries: str, store: str, batches: int = 3
) -> JobResult:
    """Upsert a table of directory entries into the business store, in batches by ``entry_id``.

    Entries without a valid postcode are quarantined. If the job is interrupted, the last committed version stays
    readable, and the next run resumes at the first unmerged batch, even if entries have since been appended.
    """
    entries_df = inputs.read_exported_entries(spark, entries)
    target = BusinessStore(spark, store)
    min_id, max_id = entries_df.agg(
        zeroifnull(F.min("entry_id")), zeroifnull(F.max("entry_id"))
    ).first()
    batch_size = math.ceil((max_id - min_id + 1) / batches)
    merge_results = [
        target.merge(entries_df, first_id, min(first_id + batch_size - 1, max_id))
        for first_id in range(min_id, max_id + 1, batch_size)
    ]
    return finish_job(
        "upsert_directory",
        target.businesses.read(),
        batches_merged=sum(merge_results),
        batches_skipped=merge_results.count(False),
    )


def refresh_enriched(
    spark: SparkSession, locations: str, entries: str, store: str, cut_off: datetime
) -> JobResult:
    """Apply the exports from ``cut_off`` onwards to the stored enriched locations, and return the changed rows.

    If the store does not exist, it is initialized from the exports before the cut-off. A naive ``cut_off``
    is interpreted as UTC.
    """
    entries_df = inputs.read_exported_entries(spark, entries)
    target = EnrichedStore(spark, store)
    is_new = col("exported_at") >= lit(
        cut_off if cut_off.tzinfo else cut_off.replace(tzinfo=UTC)
    )
    if not target.exists:
        target.create(
            inputs.read_locations(spark, locations, numbered=True),
            entries_df.filter(~is_new),
        )
    changes_df, changed_count = target.apply(entries_df.filter(is_new))
    return finish_job("refresh_enriched", changes_df, rows_changed=changed_count)


def _winners(entries: DataFrame) -> DataFrame:
    return enrichment.select_directory_values(
        directory.deduplicate_by_postcode(entries).withColumn("rank", directory.rank()),
        "rank",
    )


def _merge_ranges(ranges: list[list[int]]) -> list[list[int]]:
    """Merge overlapping or adjacent inclusive integer ranges."""
    merged = []
    for low, high in sorted(ranges):
        if merged and low <= merged[-1][1] + 1:
            merged[-1][1] = max(merged[-1][1], high)
        else:
            merged.append([low, high])
    return merged
