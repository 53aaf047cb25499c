"""Link fingerprints within a Hamming radius using a meet-in-the-middle search.

Two fingerprints within the radius share a variant that is within half the radius of each (rounded up for one,
down for the other). Every fingerprint therefore emits all such variants, the variants are shuffled, and
collisions are verified.

A radius of 3 produces 2,081 variants per fingerprint, too many to shuffle individually. The shuffle key is
therefore a variant's bit prefix, called its *cell*. All variants of a fingerprint in one cell are shuffled as a
single row and expanded afterwards. Oversized cells are split by extending the prefix, so the input per task is
bounded regardless of the size of the corpus or of a near-duplicate cluster.
"""

from collections.abc import Iterator
from functools import reduce
from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    bit_count,
    col,
    explode,
    expr,
    lit,
    shiftleft,
    shiftrightunsigned,
)

from placefill.llm import numerics
from placefill.llm.simhash import BITS
from placefill.operators import sizing
from placefill.operators.graph_blocks import label_components
from placefill.operators.lookup import Lookup

CELL_SIZE = 65_536

# Initial cell prefix length in bits, followed by the bits added at each split of an oversized cell.
_SPLITS = (8, *[4] * 13)
_VARIANT_BATCH_SIZE = 1 << 17
_PREFILTER_BITS = 22


def find_spanning_edges(
    fingerprints: DataFrame, radius: int, cell_size: int = CELL_SIZE
) -> DataFrame:
    """Return ``source, target`` edges with the same connected components as all pairs within the radius.

    ``fingerprints`` must have a unique, non-null ``fingerprint`` column. Each cell's verified pairs are reduced to
    one edge per fingerprint, so dense clusters do not produce quadratic output. ``cell_size`` does not affect
    connectivity.
    """

    def build_cell_edges(cell_rows: pa.Table) -> pa.Table:
        members = np.sort(cell_rows["fingerprint"].to_numpy())
        indices = labels = np.arange(len(members))
        for left, right in _colliding_pairs(
            cell_rows["cell"][0].as_py(), members.view(np.uint64), radius
        ):
            if len(left):
                labels = label_components(labels[left], labels[right], len(members))[
                    labels
                ]
        return pa.table(
            {
                "source": members[labels != indices],
                "target": members[labels[labels != indices]],
            }
        )

    assignments = sizing.spread(
        _assign_cells(fingerprints, radius - radius // 2, cell_size), "cell"
    )
    return assignments.groupBy("cell").applyInArrow(
        build_cell_edges, "source bigint, target bigint"
    )


def _assign_cells(fingerprints: DataFrame, max_flips: int, cell_size: int) -> DataFrame:
    """Return ``cell, fingerprint`` for each cell that contains a variant within ``max_flips`` bit flips.

    A cell ID is a 1 bit followed by the cell's prefix bits.
    """
    assignments = fingerprints.select(
        "fingerprint", lit(0).cast("bigint").alias("flips")
    )
    prefix_bits = 0
    finalized = []
    for step in _SPLITS:
        prefix_bits += step
        masks_by_flip_count = (
            f"array({', '.join(map(str, _bit_masks(step, max_flips - flips)))})"
            for flips in range(max_flips + 1)
        )
        masks = expr(f"array({', '.join(masks_by_flip_count)})")[bit_count("flips")]
        prefix = shiftrightunsigned("fingerprint", BITS - prefix_bits)
        assignments = (
            assignments.select("fingerprint", "flips", explode(masks).alias("mask"))
            .select(
                "fingerprint", (shiftleft("flips", step) + col("mask")).alias("flips")
            )
            .withColumn("cell", prefix.bitwiseXOR(col("flips")) + (1 << prefix_bits))
        )
        sizes = assignments.groupBy("cell").count()
        oversized = Lookup.build(
            sizes.filter(col("count") > cell_size).select("cell"), "cell"
        )
        if oversized.count == 0:
            break
        finalized.append(oversized.attach(assignments, "left_anti"))
        assignments = oversized.attach(assignments, "left_semi")
    return reduce(DataFrame.unionByName, finalized, assignments).select(
        "cell", "fingerprint"
    )


def _colliding_pairs(
    cell: int, members: np.ndarray, radius: int
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield batches of index pairs for the sorted ``members`` that collide in this cell and are within the radius.

    A pair can collide on several variants. To emit it once across all cells, only the canonical variant is used:
    the one obtained by flipping the lowest differing bits of the pair's first member.
    """
    half_radius = radius // 2
    batches = list(_generate_variants(cell, members, half_radius))
    if not batches:
        return
    variants, member_indices = (np.concatenate(part) for part in zip(*batches))
    order = np.argsort(variants)
    variants = variants[order]
    member_indices = member_indices[order]
    prefilter = np.zeros(1 << _PREFILTER_BITS, bool)
    prefilter[_prefilter_slots(variants)] = True

    for probes, probe_member_indices in _generate_variants(
        cell, members, radius - half_radius
    ):
        candidates = np.flatnonzero(prefilter[_prefilter_slots(probes)])
        match_starts = np.searchsorted(variants, probes[candidates], "left")
        match_counts = (
            np.searchsorted(variants, probes[candidates], "right") - match_starts
        )
        match_indices = numerics.concat_ranges(match_starts, match_counts)
        left = member_indices[match_indices]
        right = np.repeat(probe_member_indices[candidates], match_counts)
        diff_bits = remaining_bits = members[left] ^ members[right]
        for _ in range(half_radius):
            remaining_bits = remaining_bits & (remaining_bits - np.uint64(1))
        is_canonical = (left < right) & (
            members[right] ^ remaining_bits == variants[match_indices]
        )
        verified = is_canonical & (np.bitwise_count(diff_bits) <= radius)
        yield left[verified], right[verified]


def _generate_variants(
    cell: int, members: np.ndarray, max_flips: int
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield batches of all variants in the cell within ``max_flips`` of a member, each with that member's index."""
    suffix_bits = BITS - (cell.bit_length() - 1)
    nearest = members & np.uint64((1 << suffix_bits) - 1) | np.uint64(
        (cell << suffix_bits) % (1 << BITS)
    )
    prefix_flips = np.bitwise_count(members ^ nearest)
    for flips in range(max_flips + 1):
        masks = _bit_masks(suffix_bits, max_flips - flips)
        member_indices = np.flatnonzero(prefix_flips == flips)
        batch_size = max(1, _VARIANT_BATCH_SIZE // len(masks))
        for start in range(0, len(member_indices), batch_size):
            batch = member_indices[start : start + batch_size]
            yield (nearest[batch, None] ^ masks).ravel(), np.repeat(batch, len(masks))


def _bit_masks(width: int, max_set_bits: int) -> np.ndarray:
    """Return all ``width``-bit masks with at most ``max_set_bits`` bits set."""
    bit_values = [1 << bit for bit in range(width)]
    return np.array(
        [
            sum(subset)
            for count in range(max_set_bits + 1)
            for subset in combinations(bit_values, count)
        ],
        np.uint64,
    )


def _prefilter_slots(variants: np.ndarray) -> np.ndarray:
    return (
        (variants * numerics.HASH_MULTIPLIER) >> np.uint64(BITS - _PREFILTER_BITS)
    ).view(np.int64)
