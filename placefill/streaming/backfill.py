"""Backfill a store by replaying historical tables through the streaming jobs in several micro-batches."""

import math

from pyspark.sql import SparkSession

from placefill import settings
from placefill.sources.scratch import new_scratch_path
from placefill.streaming.runner import Pace

_MIN_ROWS_PER_FILE = 1_000
_MIN_ROWS_PER_STATE_STORE = 50_000


def stage_stream_files(
    spark: SparkSession, *table_paths: str, num_batches: int = 3
) -> tuple[list[str], Pace]:
    """Copy each table, unchanged, to a staging directory of evenly sized files for ``num_batches`` micro-batches.

    Returns the directories and a trigger config that reads the one with the most files in that many batches. For a
    large table, each batch has at least one file per core, and there is one state partition per shuffle partition.
    """
    staging_dirs, max_files, total_rows = [], 0, 0
    for table_path in table_paths:
        df = spark.read.parquet(table_path)
        staging_dir = new_scratch_path(spark, "arriving")
        rows_per_batch = math.ceil(df.count() / num_batches)
        num_files = min(
            max(1, rows_per_batch // _MIN_ROWS_PER_FILE),
            spark.sparkContext.defaultParallelism,
        )
        df.write.option(
            "maxRecordsPerFile", math.ceil(rows_per_batch / num_files)
        ).parquet(staging_dir)
        staging_dirs.append(staging_dir)
        max_files = max(
            max_files,
            len(spark.read.schema(df.schema).parquet(staging_dir).inputFiles()),
        )
        total_rows += rows_per_batch * num_batches
    files_per_batch = math.ceil(max_files / num_batches)
    last_batch_has_files = files_per_batch * (num_batches - 1) < max_files
    return staging_dirs, Pace(
        files_per_batch=max(
            1, files_per_batch if last_batch_has_files else files_per_batch - 1
        ),
        state_partitions=min(
            2 + total_rows // _MIN_ROWS_PER_STATE_STORE,
            settings.get_shuffle_partitions(spark),
        ),
    )
