"""Exact membership tests over a known key universe in a few bits per key, using only built-in Spark functions.

The first Bloom filter stores the members. The second stores the first filter's false positives among the rest of
the universe, the third stores the second's false positives among the members, and so on until none remain (Larisch
et al., "CRLite", 2017). The first level that rejects a key determines the result. A membership test is a single
column expression and needs no join.
"""

import math
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    approx_count_distinct,
    bit_or,
    bool_and,
    col,
    count,
    explode,
    expr,
    forall,
    getbit,
    lit,
    pmod,
    sequence,
    shiftright,
    split,
    transform,
    when,
    xxhash64,
)

from placefill.errors import InputError
from placefill.sources.scratch import materialize_measured

MAX_BYTES = 32 * 1024 * 1024

# Each level costs a Spark job, so cap the false positive rate at 1 in 2**4 to limit the number of levels.
_MIN_HASHES = 4


@dataclass(frozen=True)
class BloomLevel:
    """A single Bloom filter, stored as 64-bit words."""

    number: int
    hashes: int
    words: list[int]

    def holds(self, key: Column) -> Column:
        # The optimiser constant-folds this string into an array; one literal per word would bloat the query plan.
        words = split(lit(",".join(map(str, self.words))), ",").cast("array<bigint>")

        def is_set(hash_index: Column) -> Column:
            position = self.position(key, hash_index)
            return getbit(words[shiftright(position, 6)], position % 64) == 1

        return forall(sequence(lit(1), lit(self.hashes)), is_set)

    def position(self, key: Column, hash_index: Column) -> Column:
        return pmod(
            xxhash64(lit(self.number), hash_index, key), lit(64 * len(self.words))
        ).cast("int")


@dataclass(frozen=True)
class BloomCascade:
    """A membership filter that is exact for the universe it was built on. Other keys may be false positives."""

    levels: tuple[BloomLevel, ...]

    @classmethod
    def build(
        cls, members: DataFrame, universe: DataFrame, max_bytes: int = MAX_BYTES
    ) -> "BloomCascade":
        """Build a cascade from two DataFrames with a ``key`` column, ignoring duplicates and nulls.

        The universe is scanned twice, and only keys that pass the first level are shuffled. Each level is sized
        before it is built, and ``InputError`` is raised if the cascade would exceed ``max_bytes``.
        """
        probe_keys = universe.select("key")
        probe_count = universe.agg(approx_count_distinct("key")).first()[0]
        level_keys = members.select("key").dropna().distinct()
        levels = []
        while True:
            level_keys, metrics = materialize_measured(level_keys, keys=count("*"))
            if metrics["keys"] == 0:
                return cls(tuple(levels))
            # Target about half as many false positives as the level has keys, so that successive levels shrink.
            num_hashes = max(
                _MIN_HASHES, math.ceil(math.log2(1 + 2 * probe_count / metrics["keys"]))
            )
            num_words = math.ceil(metrics["keys"] * num_hashes / math.log(2) / 64)
            if 8 * (num_words + sum(len(level.words) for level in levels)) > max_bytes:
                raise InputError(
                    f"The list needs a filter of more than {max_bytes} bytes"
                )
            levels.append(
                _populate_level(
                    BloomLevel(len(levels), num_hashes, [0] * num_words), level_keys
                )
            )
            false_positives = _subtract_keys(
                probe_keys.dropna().filter(levels[-1].holds(col("key"))), level_keys
            )
            level_keys, probe_keys, probe_count = (
                false_positives,
                level_keys,
                metrics["keys"],
            )

    def contains(self, key: Column) -> Column:
        """Return whether the key is a member, or false if it is null."""
        is_member = when(key.isNull(), False)
        for level in self.levels:
            is_member = is_member.when(~level.holds(key), level.number % 2 == 1)
        return is_member.otherwise(len(self.levels) % 2 == 1)


def _populate_level(level: BloomLevel, keys: DataFrame) -> BloomLevel:
    positions = transform(
        sequence(lit(1), lit(level.hashes)), lambda n: level.position(col("key"), n)
    )
    words = (
        keys.select(explode(positions).alias("position"))
        .groupBy(shiftright("position", 6))
        .agg(bit_or(expr("shiftleft(1L, position % 64)")))
    )
    for index, word in words.collect():
        level.words[index] = word
    return level


def _subtract_keys(keys: DataFrame, excluded: DataFrame) -> DataFrame:
    """Return the distinct keys not in ``excluded``. Partial aggregation collapses hot keys before the shuffle."""
    flagged = keys.withColumn("wanted", lit(True)).unionByName(
        excluded.withColumn("wanted", lit(False))
    )
    return (
        flagged.groupBy("key")
        .agg(bool_and("wanted").alias("wanted"))
        .filter("wanted")
        .select("key")
    )
