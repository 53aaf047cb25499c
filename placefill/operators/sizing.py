"""Repartition data to increase the parallelism of expensive steps."""

from pyspark.sql import Column, DataFrame

from placefill import settings


def spread(df: DataFrame, *partition_cols: Column | str) -> DataFrame:
    """Hash-partition rows across all shuffle partitions before a step that is expensive for its input size.

    The explicit partition count prevents adaptive query execution from coalescing the small partitions.
    """
    return df.repartition(
        settings.get_shuffle_partitions(df.sparkSession), *partition_cols
    )
