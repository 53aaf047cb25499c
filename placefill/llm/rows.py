"""Shared DataFrame helpers for word splitting, sampling and avoiding column name collisions."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    lit,
    octet_length,
    pmod,
    regexp_extract_all,
    struct,
    xxhash64,
)

from placefill.sources.scratch import materialize

SPACE = r"[\x20\x09-\x0D]"
WORD = r"[^\x20\x09-\x0D]+"

SAMPLE_BYTES = 48 * 1024 * 1024

_HASH_RANGE = 1 << 62


def words(text: Column) -> Column:
    """Split text into words on ASCII whitespace. Null text gives an empty array."""
    return regexp_extract_all(coalesce(text, lit("")), lit(WORD), 0)


def word_count(text: Column) -> Column:
    """Count the words returned by :func:`words`."""
    return F.size(words(text)).cast("bigint")


def wrap_rows(df: DataFrame, **extra_columns: Column) -> DataFrame:
    """Wrap the input columns in a ``row`` struct so that their names cannot collide with ``extra_columns``."""
    return df.select(
        struct("*").alias("row"),
        *(column.alias(name) for name, column in extra_columns.items())
    )


def unwrap_rows(df: DataFrame, new_fields: Column) -> DataFrame:
    """Undo :func:`wrap_rows` and append the fields of struct ``new_fields``, replacing columns with the same names."""
    nested = df.select("row", new_fields.alias("added"))
    new_names = {name.lower() for name in nested.schema["added"].dataType.names}
    retained_names = (
        name
        for name in nested.schema["row"].dataType.names
        if name.lower() not in new_names
    )
    return nested.select(
        *(col("row")[name].alias(name) for name in retained_names), "added.*"
    )


def with_fields(df: DataFrame, new_fields: Column) -> DataFrame:
    """Append a struct's fields as top-level columns, replacing columns with the same names."""
    return unwrap_rows(wrap_rows(df, fields=new_fields), col("fields"))


def bounded_sample(df: DataFrame, max_rows: int, *key_columns: str) -> DataFrame:
    """Sample up to ``max_rows`` rows with the lowest key hashes, independent of partitioning.

    A loose hash threshold is applied first so that the number of rows sent to one task does not grow with the table.
    """
    key_hash = pmod(xxhash64(*key_columns), lit(_HASH_RANGE))
    threshold = min(
        _HASH_RANGE, _HASH_RANGE * (2 * max_rows + 50) // max(df.count(), 1)
    )
    return (
        df.filter(key_hash < threshold).orderBy(key_hash, *key_columns).limit(max_rows)
    )


def limit_by_bytes(sample: DataFrame, text_column: str, max_bytes: int) -> DataFrame:
    """Limit a bounded sample to ``max_bytes`` of text, taking rows in hash order and skipping any that do not fit."""
    materialized = materialize(sample)
    text_hash = xxhash64(text_column)
    remaining_bytes, excluded_hashes = max_bytes, []
    for hash_value, size in sorted(
        materialized.select(text_hash, octet_length(text_column)).collect()
    ):
        if size > remaining_bytes:
            excluded_hashes.append(hash_value)
        else:
            remaining_bytes -= size
    return materialized.filter(~text_hash.isin(excluded_hashes))
