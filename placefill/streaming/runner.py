"""Read file streams and run streaming queries, either until caught up or indefinitely."""

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter

from placefill.session import configured
from placefill.sources.filesystem import HadoopPath
from placefill.sources.scratch import temporary_tables

# Late rows must not be dropped, so state grows with key cardinality. RocksDB keeps it off the executor heap.
# Join state format 3 keeps both sides in one state store per partition instead of four.
_STATE_DEFAULTS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.sql.streaming.join.stateFormatVersion": "3",
}

# A plain rename is atomic on a mounted disk, and Spark's default checkpoint manager spawns several processes per rename.
_MOUNTED_DISK_DEFAULTS = {
    "spark.sql.streaming.checkpointFileManagerClass": (
        "org.apache.spark.sql.execution.streaming.checkpointing.FileSystemBasedCheckpointFileManager"
    ),
}


@dataclass(frozen=True)
class Pace:
    """Trigger, batch size and state partitioning settings for a streaming query.

    If ``files_per_batch`` is 0, all available files are read in one micro-batch. If ``every_seconds`` is 0, the
    query stops once it has caught up; otherwise it polls for new files at that interval until it is stopped.
    ``state_partitions`` is fixed by a store's first run; 0 uses the session's shuffle partition count.
    """

    files_per_batch: int = 0
    every_seconds: int = 0
    state_partitions: int = 0


def read_parquet_stream(
    spark: SparkSession, folder: str, schema: str, trigger_config: Pace
) -> DataFrame:
    """Read a directory of Parquet files as a streaming DataFrame."""
    reader = spark.readStream.schema(schema)
    if trigger_config.files_per_batch:
        reader = reader.option("maxFilesPerTrigger", trigger_config.files_per_batch)
    return reader.parquet(folder)


def run(
    spark: SparkSession, writer: DataStreamWriter, store: str, trigger_config: Pace
) -> dict[str, int]:
    """Run a query checkpointed under ``store`` and return metrics containing its last batch ID."""
    trigger = (
        {"processingTime": f"{trigger_config.every_seconds} seconds"}
        if trigger_config.every_seconds
        else {"availableNow": True}
    )
    is_mounted = HadoopPath(spark, store).qualified().startswith("file:")
    defaults = _STATE_DEFAULTS | (_MOUNTED_DISK_DEFAULTS if is_mounted else {})
    conf = {
        key: value
        for key, value in defaults.items()
        if spark.conf.get(key, None) is None
    }
    if trigger_config.state_partitions:
        conf["spark.sql.shuffle.partitions"] = str(trigger_config.state_partitions)
    # A query copies the session config when it starts.
    with configured(spark, conf):
        query = (
            writer.option("checkpointLocation", f"{store}/checkpoint")
            .trigger(**trigger)
            .start()
        )
    try:
        query.awaitTermination()
    finally:
        query.stop()
    return {"last_batch": query.lastProgress["batchId"] if query.lastProgress else -1}


def run_foreach_batch(
    stream_df: DataFrame,
    output_mode: str,
    write_batch: Callable[[DataFrame, int], None],
    store: str,
    trigger_config: Pace,
) -> dict[str, int]:
    """Like :func:`run`, with a ``foreachBatch`` sink. ``write_batch`` must be idempotent: the last batch may be replayed."""

    def write_batch_with_cleanup(batch_df: DataFrame, batch_id: int) -> None:
        with temporary_tables(batch_df.sparkSession):
            write_batch(batch_df, batch_id)

    spark = stream_df.sparkSession
    metrics = run(
        spark,
        stream_df.writeStream.outputMode(output_mode).foreachBatch(
            write_batch_with_cleanup
        ),
        store,
        trigger_config,
    )
    if not HadoopPath(spark, f"{store}/checkpoint/commits").entries():
        # No input has arrived yet. Write an empty batch so the tables exist for downstream readers.
        write_batch_with_cleanup(spark.createDataFrame([], stream_df.schema), -1)
    return metrics
