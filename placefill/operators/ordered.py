"""Select, number and compare ordered rows within arbitrarily large groups.

A window function processes each group in a single task. These operators avoid that skew: row selection
uses partial aggregation, and running aggregates are computed over balanced range partitions.
"""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    lit,
    max_by,
    min_by,
    spark_partition_id,
    struct,
)

from placefill.functions import columns
from placefill.sources.scratch import materialize


def first_per_key(
    rows: DataFrame,
    key: Sequence[str],
    order_by: Sequence[Column | str],
    **aggregates: Column
) -> DataFrame:
    """Return the first row per key (ascending, nulls first), plus any ``aggregates`` over that key's rows."""
    return _select_row_per_key(min_by, rows, key, order_by, aggregates)


def last_per_key(
    rows: DataFrame,
    key: Sequence[str],
    order_by: Sequence[Column | str],
    **aggregates: Column
) -> DataFrame:
    """Return the last row per key. See :func:`first_per_key`."""
    return _select_row_per_key(max_by, rows, key, order_by, aggregates)


def majority_vote(
    counts_df: DataFrame, key: Sequence[str], choice_col: str
) -> DataFrame:
    """Return the ``choice_col`` value with the highest total ``count`` per key, breaking ties by smallest value.

    The result also includes that value's ``votes``, the number of distinct ``choices`` and the total ``all_votes``.
    """
    votes_df = counts_df.groupBy(*key, choice_col).agg(F.sum("count").alias("votes"))
    return first_per_key(
        votes_df,
        key,
        [-col("votes"), choice_col],
        choices=count("*"),
        all_votes=F.sum("votes"),
    )


def with_running_aggregate(
    rows: DataFrame,
    group_by: Sequence[str],
    order_by: Sequence[str],
    output_col: str,
    agg_func: Callable[[str], Column],
    value: Column,
) -> DataFrame:
    """Add the aggregate of ``value`` over the preceding rows in each group; null for a group's first row.

    ``agg_func`` must be able to merge its own partial results: ``F.sum``, ``F.min`` or ``F.max``.
    The input is range-partitioned evenly, so a large group spans many partitions. Each partition gets an
    extra leading row with the aggregate of the preceding partitions and is then processed independently.
    Sampling the range boundaries reads ``rows`` a second time, so materialize expensive inputs first.
    """

    def aggregate_preceding(window: WindowSpec) -> Column:
        return agg_func("_value").over(
            window.rowsBetween(Window.unboundedPreceding, -1)
        )

    # Materialize because the range boundaries are sampled and both reads below must see the same partitions.
    partitioned_df = materialize(
        rows.repartitionByRange(*group_by, *order_by).withColumn(
            "_slice", spark_partition_id()
        )
    )
    partitioned_df = partitioned_df.withColumn("_value", value)
    carryover_df = (
        partitioned_df.groupBy(*group_by, "_slice")
        .agg(agg_func("_value").alias("_value"))
        .withColumn(
            "_value",
            aggregate_preceding(Window.partitionBy(*group_by).orderBy("_slice")),
        )
        .filter(col("_value").isNotNull())
    )
    return (
        partitioned_df.withColumn("_is_row", lit(True))
        .unionByName(
            carryover_df.withColumn("_is_row", lit(False)), allowMissingColumns=True
        )
        .withColumn(
            output_col,
            aggregate_preceding(
                Window.partitionBy(*group_by, "_slice").orderBy("_is_row", *order_by)
            ),
        )
        .filter("_is_row")
        .drop("_slice", "_value", "_is_row")
    )


def with_row_number(
    rows: DataFrame, group_by: Sequence[str], order_by: Sequence[str], output_col: str
) -> DataFrame:
    """Add a 1-based row number per group. ``order_by`` must uniquely identify the rows within a group."""
    counted_df = with_running_aggregate(
        rows, group_by, order_by, output_col, F.sum, lit(1).cast("bigint")
    )
    return counted_df.withColumn(output_col, coalesce(output_col, lit(0)) + 1)


def with_previous_row(
    rows: DataFrame,
    group_by: Sequence[str],
    order_by: Sequence[str],
    value_cols: Sequence[str],
    output_col: str = "previous",
) -> DataFrame:
    """Add a struct of the previous row's ``order_by`` and ``value_cols`` columns; null for a group's first row."""
    return with_running_aggregate(
        rows, group_by, order_by, output_col, F.max, struct(*order_by, *value_cols)
    )


def _select_row_per_key(
    select_func: Callable[[Column, Column], Column],
    rows: DataFrame,
    key: Sequence[str],
    order_by: Sequence[Column | str],
    aggregates: dict[str, Column],
) -> DataFrame:
    non_key_cols = [columns.quoted(name) for name in rows.columns if name not in key]
    selected_df = rows.groupBy(*key).agg(
        select_func(struct(*non_key_cols), struct(*order_by)).alias("_row"),
        *(expr.alias(name) for name, expr in aggregates.items()),
    )
    return selected_df.select(*key, "_row.*", *aggregates)
