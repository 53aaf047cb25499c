"""Join a large table with skewed keys to a lookup table that has few rows per key."""

import math
from collections.abc import Mapping
from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    ceil,
    coalesce,
    col,
    explode,
    isnotnull,
    lit,
    pmod,
    sequence,
    spark_partition_id,
    xxhash64,
)
from pyspark.sql.types import ArrayType, BinaryType, DataType, StringType, StructType

from placefill import settings
from placefill.functions import columns
from placefill.sources.scratch import materialize, materialize_measured

# A hot key is split into chunks no larger than the average shuffle partition divided by this number.
_PIECES_PER_PARTITION = 4


@dataclass(frozen=True)
class Lookup:
    """A lookup table with its join key and estimated size.

    The size determines the join strategy. Up to the session's broadcast limit, the lookup is broadcast and the
    large table is not shuffled. Above it, the large table's keys are counted, and any that would overload a
    task, including null, are salted in proportion to their row counts.
    """

    rows: DataFrame
    key: tuple[str, ...]
    column_bytes: Mapping[str, int]
    count: int | None = None

    @classmethod
    def build(cls, df: DataFrame, *key: str) -> "Lookup":
        """Materialize ``df`` and collect its row count and column sizes in a single pass."""
        materialized, metrics = materialize_measured(
            df, count=F.count("*"), sizes=estimate_column_sizes(df)
        )
        return cls(
            materialized,
            key,
            dict(zip(df.columns, metrics["sizes"], strict=True)),
            metrics["count"],
        )

    @property
    def is_small(self) -> bool:
        """Whether the lookup fits within the session's broadcast limit."""
        return sum(self.column_bytes.values()) <= settings.get_broadcast_limit(
            self.rows.sparkSession
        )

    def renamed(self, **new_names: str) -> "Lookup":
        """Return a copy with the given columns renamed, including join key columns."""
        return Lookup(
            self.rows.toDF(*(new_names.get(name, name) for name in self.rows.columns)),
            tuple(new_names.get(name, name) for name in self.key),
            {
                new_names.get(name, name): size
                for name, size in self.column_bytes.items()
            },
            self.count,
        )

    def only(self, *col_names: str) -> "Lookup":
        """Project the lookup to its join key and the given columns, which may make it small enough to broadcast."""
        selected_cols = (*self.key, *col_names)
        sizes = {
            name: size
            for name, size in self.column_bytes.items()
            if name in selected_cols
        }
        return replace(self, rows=self.rows.select(*selected_cols), column_bytes=sizes)

    def attach(
        self, facts: DataFrame, how: str = "left", skewed: bool = True
    ) -> DataFrame:
        """Join ``facts`` to this lookup, appending the lookup's non-key columns. Null keys never match.

        ``how`` is 'left', 'inner', 'left_semi' or 'left_anti'. Pass ``skewed=False`` when the facts have unique
        keys to skip counting them.
        """
        if self.is_small:
            joined = facts.join(broadcast(self.rows), list(self.key), how)
        elif skewed:
            joined = self._salted_join(facts, how)
        else:
            joined = facts.join(self.rows.hint("merge"), list(self.key), how)
        value_cols = (
            [name for name in self.rows.columns if name not in self.key]
            if how in ("left", "inner")
            else []
        )
        return joined.selectExpr(*map(columns.quoted, [*facts.columns, *value_cols]))

    def flag(self, facts: DataFrame, output_col: str, skewed: bool = True) -> DataFrame:
        """Add a boolean ``output_col`` for whether each fact's key is in this lookup. Lookup keys must be unique."""
        flags = replace(
            self.only(), rows=self.rows.select(*self.key, lit(True).alias(output_col))
        )
        return flags.attach(facts, skewed=skewed).withColumn(
            output_col, isnotnull(output_col)
        )

    def read_once(self, facts: DataFrame) -> DataFrame:
        """Materialize expensive ``facts`` if the join will be salted, since a salted join reads them twice."""
        return facts if self.is_small else materialize(facts)

    def _salted_join(self, facts: DataFrame, how: str) -> DataFrame:
        key_hash = xxhash64(
            *(col(name).cast(self.rows.schema[name].dataType) for name in self.key)
        )
        counts, metrics = materialize_measured(
            facts.groupBy(key_hash.alias("_hash")).count(), total=F.sum("count")
        )
        num_chunks = _PIECES_PER_PARTITION * settings.get_shuffle_partitions(
            facts.sparkSession
        )
        chunk_size = math.ceil((metrics["total"] or 1) / num_chunks)
        # Safe to broadcast: fewer than `num_chunks` keys can exceed total / num_chunks, and each takes 16 bytes.
        hot_keys = counts.select(
            "_hash", ceil(col("count") / chunk_size).alias("_ways")
        ).filter("_ways > 1")
        hot_keys = broadcast(hot_keys)
        num_salts = coalesce("_ways", lit(1))

        def add_salt(df: DataFrame, salt: Column) -> DataFrame:
            return (
                df.join(hot_keys, key_hash == col("_hash"), "left")
                .withColumn("_salt", salt)
                .drop("_hash", "_ways")
            )

        # Use a deterministic salt so task retries route rows identically. The partition id spreads duplicate rows.
        salted = add_salt(
            facts,
            pmod(
                xxhash64(spark_partition_id(), *map(columns.named, facts.columns)),
                num_salts,
            ),
        )
        replicated = add_salt(self.rows, explode(sequence(lit(0), num_salts - 1)))
        return salted.join(replicated.hint("merge"), [*self.key, "_salt"], how)


def estimate_column_sizes(df: DataFrame) -> Column:
    """Return an aggregate struct with the estimated in-memory size of each column, in bytes."""
    sizes = (
        _value_size_sql(columns.quoted(field.name), field.dataType)
        for field in df.schema
    )
    return F.expr(f"struct({', '.join(f'coalesce(sum({size}), 0)' for size in sizes)})")


def _value_size_sql(expr: str, dtype: DataType) -> str:
    if isinstance(dtype, StringType | BinaryType):
        size = f"octet_length({expr})"
    elif isinstance(dtype, ArrayType):
        size = f"aggregate({expr}, 0L, (total, item) -> total + {_value_size_sql('item', dtype.elementType)})"
    elif isinstance(dtype, StructType):
        size = " + ".join(
            _value_size_sql(f"{expr}.{columns.quoted(field.name)}", field.dataType)
            for field in dtype
        )
    else:
        return "12L"
    return f"coalesce({size}, 0) + 20L"
