"""Mix sources according to target weights, interleaving them evenly across the training run.

Each source's documents are reshuffled every epoch, concatenated and split into blocks with a fixed word count.
The run is a sequence of slots, each holding one block. Slots are assigned to sources by mapping the van der Corput
sequence through the cumulative weights, so any contiguous range of slots approximates the target proportions.
Each source's n-th slot is then joined to its n-th block.
"""

import math
from collections.abc import Callable, Iterator, Mapping, Sequence
from dataclasses import dataclass
from fractions import Fraction

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_last,
    broadcast,
    coalesce,
    col,
    explode,
    expr,
    greatest,
    least,
    lit,
    min_by,
    monotonically_increasing_id,
    sequence,
    struct,
    xxhash64,
)

from placefill.errors import InputError
from placefill.functions import columns
from placefill.llm import numerics, rows
from placefill.operators.lookup import Lookup
from placefill.operators.ordered import with_running_aggregate
from placefill.sources.scratch import materialize

MAX_EPOCHS = 3
BLOCK_WORDS = 1024
MAX_SOURCES = 100_000

Weights = Mapping[str | None, float]

_POINTS_PER_TASK = 1 << 20


@dataclass(frozen=True)
class MixPlan:
    """A planned data mix, with views per span, per training document and per input row."""

    _rows: DataFrame
    _spans: DataFrame

    def spans(self) -> DataFrame:
        """Return the word spans that fill each slot, as ``slot, offset, source, doc_id, epoch, start, length``."""
        return self._spans.drop("row_no")

    def usage(self) -> DataFrame:
        """Return every input row with its ``size``, ``source_size``, ``target`` and ``taken`` (words sampled)."""
        taken_df = self._spans.groupBy("row_no").agg(F.sum("length").alias("taken"))
        joined_df = self._rows.join(taken_df, "row_no", "left").fillna({"taken": 0})
        return rows.unwrap_rows(
            joined_df, struct("size", "source_size", "target", "taken")
        )

    def documents(self) -> DataFrame:
        """Return each input row once per ``epoch`` that samples it; ``slot, offset`` gives the training order.

        Texts are never truncated, including the document in which a source reaches its target. A source therefore
        exceeds its target by the remainder of that document, which :meth:`spans` and :meth:`usage` do not count.
        """
        positions_df = self._spans.groupBy("row_no", "epoch").agg(
            F.min("slot").alias("slot"), min_by("offset", "slot").alias("offset")
        )
        joined_df = Lookup.build(positions_df, "row_no").attach(
            self._rows, "inner", skewed=False
        )
        return rows.unwrap_rows(joined_df, struct("epoch", "slot", "offset"))


def plan_mix(
    docs: DataFrame,
    weights: Weights | Callable[[Sequence[str | None]], Weights],
    total_words: int | None = None,
    max_epochs: int = MAX_EPOCHS,
    block_words: int = BLOCK_WORDS,
    seed: int = 0,
    size: Column | None = None,
) -> MixPlan:
    """Plan a mix of ``total_words`` words (default: the corpus size) from ``doc_id, source, text`` rows.

    ``weights`` is a mapping, or a function that receives the sources sorted by code point with null last. Sources
    without a weight are excluded. ``size`` optionally supplies precomputed word counts. Each source contributes
    its target, rounded to a whole word, and the result is deterministic for a given seed.

    A null source is treated as a separate source. Null or empty texts have no words and are never sampled; long
    texts span multiple blocks. Duplicate rows and null ids are treated like any other row. Extra columns are
    passed through unless they collide with an output column. Empty input produces empty results. More than
    ``MAX_SOURCES`` sources raise an ``InputError``.
    """
    keyed_df = rows.wrap_rows(
        docs,
        row_no=monotonically_increasing_id(),
        doc_id=col("doc_id"),
        source=col("source").cast("string"),
        size=(
            rows.word_count(col("text"))
            if size is None
            else coalesce(size, lit(0)).cast("bigint")
        ),
    )
    materialized_df = materialize(keyed_df)
    sizes = _source_sizes(materialized_df)
    total = sum(sizes.values()) if total_words is None else total_words
    source_targets = targets(
        sizes, weights(list(sizes)) if callable(weights) else weights, total, max_epochs
    )
    quotas = [round(source_targets[source]) for source in sizes]

    source_plan = {
        "source_key": pa.array(
            [{"source": source} for source in sizes], pa.struct({"source": pa.string()})
        ),
        "source_no": pa.array(range(len(sizes)), pa.int64()),
        "source_size": pa.array(sizes.values(), pa.int64()),
        "target": pa.array(
            [float(source_targets[source]) for source in sizes], pa.float64()
        ),
        "quota": pa.array(quotas, pa.int64()),
    }
    spark = docs.sparkSession
    planned_df = materialized_df.withColumn(
        "source_key", columns.struct(source=col("source"))
    )
    planned_df = planned_df.join(
        broadcast(spark.createDataFrame(pa.table(source_plan))), "source_key"
    )
    slots_df = schedule_blocks(
        spark, [math.ceil(quota / block_words) for quota in quotas]
    )
    spans_df = _block_spans(planned_df.drop("row"), block_words, seed).join(
        slots_df.hint("merge"), ["source_no", "block"]
    )
    return MixPlan(
        planned_df,
        spans_df.select(
            "slot", "offset", "source", "doc_id", "epoch", "start", "length", "row_no"
        ),
    )


def targets(
    sizes: Mapping[str | None, int],
    weights: Weights,
    total: int,
    max_epochs: int = MAX_EPOCHS,
) -> dict[str | None, Fraction]:
    """Allocate ``total`` by weight, capping each source at ``max_epochs`` epochs and redistributing the excess."""
    if any(weight < 0 for weight in weights.values()):
        raise InputError("A source's weight cannot be negative")
    active_weights = {
        source: Fraction(weights[source]) for source in sizes if weights.get(source)
    }
    shares = dict.fromkeys(sizes, Fraction(0))
    remaining = Fraction(total)
    remaining_weight = sum(active_weights.values())
    for source in sorted(
        active_weights, key=lambda source: sizes[source] / active_weights[source]
    ):
        shares[source] = min(
            Fraction(max_epochs * sizes[source]),
            remaining * active_weights[source] / remaining_weight,
        )
        remaining = remaining - shares[source]
        remaining_weight = remaining_weight - active_weights[source]
    return shares


def schedule_blocks(spark: SparkSession, blocks: Sequence[int]) -> DataFrame:
    """Return ``slot, source_no, block`` rows with consecutive slots from 0, assigning ``blocks[n]`` to source n.

    The first 2**m van der Corput points, scaled by 2**m, are the bit-reversed m-bit integers. Each source is
    assigned a contiguous range with one integer per block, so it gets exactly its share; unassigned points are
    skipped. Ranks are computed in closed form, which avoids a sort and keeps large sources from causing task skew.
    """
    bounds = numerics.lengths_to_offsets(np.array(blocks, np.int64))
    bits = max(int(bounds[-1]) - 1, 0).bit_length()

    def assign_slots(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            index = batch["id"].to_numpy()
            point = sum(
                ((index >> bit & 1) << (bits - 1 - bit) for bit in range(bits)),
                np.zeros_like(index),
            )
            point = point[point < bounds[-1]]
            source = np.searchsorted(bounds, point, "right") - 1
            rank = _count_earlier_below(
                point, bounds[source + 1], bits
            ) - _count_earlier_below(point, bounds[source], bits)
            yield pa.record_batch(
                {
                    "slot": _count_earlier_below(point, bounds[-1], bits),
                    "source_no": source,
                    "block": rank,
                }
            )

    indices_df = spark.range(
        0, 1 << bits, numPartitions=math.ceil((1 << bits) / _POINTS_PER_TASK)
    )
    return indices_df.mapInArrow(
        assign_slots, "slot bigint, source_no bigint, block bigint"
    )


def _count_earlier_below(point: np.ndarray, limit: np.ndarray, bits: int) -> np.ndarray:
    """For each point, count the earlier van der Corput points that are less than its limit.

    For each set bit of a point, all numbers with the same lower bits and a 0 at that position precede it.
    """
    count = np.zeros_like(point)
    for bit in range(bits):
        low_bits = point & ((1 << bit) - 1)
        stride = 2 << bit
        count += (point >> bit & 1) * ((limit - low_bits + stride - 1) // stride)
    return count


def _source_sizes(df: DataFrame) -> dict[str | None, int]:
    sizes = (
        df.groupBy("source")
        .sum("size")
        .orderBy(asc_nulls_last("source"))
        .take(MAX_SOURCES + 1)
    )
    if len(sizes) > MAX_SOURCES:
        raise InputError(f"A mix takes at most {MAX_SOURCES} sources; group them first")
    return dict(sizes)


def _block_spans(planned_df: DataFrame, block_words: int, seed: int) -> DataFrame:
    """Return each document's span in each ``block`` of its source's shuffled stream, up to the source's quota."""
    last_epoch = expr("(quota - 1) div source_size")
    stream_df = (
        planned_df.filter("size > 0 AND quota > 0")
        .withColumn("epoch", explode(sequence(lit(0), last_epoch)))
        .withColumn("draw", xxhash64("doc_id", "size", "epoch", lit(seed)))
        .select(
            "source_no", "epoch", "draw", "row_no", "source", "doc_id", "size", "quota"
        )
    )
    stream_df = with_running_aggregate(
        stream_df,
        ["source_no"],
        ["epoch", "draw", "row_no"],
        "begin",
        F.sum,
        col("size"),
    )
    block_begin = col("block") * block_words
    span_begin = greatest("begin", block_begin)
    return (
        stream_df.fillna({"begin": 0})
        .filter("begin < quota")
        .withColumn("stop", least(col("begin") + col("size"), "quota"))
        .withColumn(
            "block",
            explode(
                expr(f"sequence(begin div {block_words}, (stop - 1) div {block_words})")
            ),
        )
        .withColumn("offset", span_begin - block_begin)
        .withColumn("start", span_begin - col("begin"))
        .withColumn("length", least("stop", block_begin + block_words) - span_begin)
    )
