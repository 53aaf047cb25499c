"""A blocked Bloom filter that is built and probed as a DataFrame."""

import math
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    array_repeat,
    bit_or,
    call_function,
    col,
    count,
    forall,
    lit,
    pmod,
    xxhash64,
    zip_with,
)

from placefill.operators.lookup import Lookup
from placefill.sources.scratch import materialize_measured

WORDS_PER_BLOCK = 8
BITS_PER_BLOCK = 64 * WORDS_PER_BLOCK


@dataclass(frozen=True)
class BloomFilter:
    """A probabilistic set of strings with no false negatives and a low false positive rate.

    ``blocks`` has the schema ``block int, words array<bigint>``, numbered consecutively from 0. A key maps
    to block ``pmod(xxhash64(key), block_count)`` and sets bit ``xxhash64(key, i) & 63`` of its word ``i``,
    so a probe reads a single block. At 13 bits per key the false positive rate is about 0.3%.
    """

    blocks: DataFrame
    block_count: int

    @classmethod
    def build(cls, df: DataFrame, key: str, bits_per_key: int = 13) -> "BloomFilter":
        """Build a filter sized for the distinct non-null values of the ``key`` column."""
        distinct_keys, metrics = materialize_measured(
            df.select(key).dropna().distinct(), keys=count("*")
        )
        block_count = max(1, math.ceil(metrics["keys"] * bits_per_key / BITS_PER_BLOCK))
        masks = distinct_keys.select(
            _block_index(key, block_count).alias("block"),
            _bit_masks(key).alias("words"),
        )
        empty_blocks = df.sparkSession.range(block_count).select(
            col("id").cast("int").alias("block"),
            array_repeat(lit(0).cast("bigint"), WORDS_PER_BLOCK).alias("words"),
        )
        words = array(*(bit_or(col("words")[i]) for i in range(WORDS_PER_BLOCK)))
        return cls(
            masks.unionByName(empty_blocks).groupBy("block").agg(words.alias("words")),
            block_count,
        )

    @classmethod
    def from_blocks(cls, blocks: DataFrame) -> "BloomFilter":
        """Restore a filter from previously stored blocks."""
        return cls(blocks, blocks.count())

    def flag(self, df: DataFrame, key: str, output_col: str) -> DataFrame:
        """Add a boolean ``output_col`` that is false only if the row's key is definitely not in the set."""
        probes = df.withColumn("block", _block_index(key, self.block_count))
        bits = zip_with(
            "words", _bit_masks(key), lambda word, mask: word.bitwiseAND(mask)
        )
        might_contain = col(key).isNotNull() & forall(bits, lambda bit: bit != 0)
        return (
            Lookup.build(self.blocks, "block")
            .attach(probes)
            .select(*df.columns, might_contain.alias(output_col))
        )


def _block_index(key: str, block_count: int) -> Column:
    return pmod(xxhash64(key), lit(block_count)).cast("int")


def _bit_masks(key: str) -> Column:
    bits = (
        xxhash64(key, lit(i)).bitwiseAND(63).cast("int") for i in range(WORDS_PER_BLOCK)
    )
    return array(
        *(call_function("shiftleft", lit(1).cast("bigint"), bit) for bit in bits)
    )
