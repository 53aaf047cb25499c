"""String similarity metrics ranging from 0 to 1, computed over Unicode code points."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    array_intersect,
    array_size,
    array_union,
    greatest,
    levenshtein,
    lit,
    regexp_extract_all,
    try_divide,
)


def grams(value: Column | str, length: int) -> Column:
    """Return all character n-grams of the given length, in order and including duplicates."""
    return regexp_extract_all(value, lit(rf"(?s)\G(?=(.{{{length}}}))."), 1)


def trigrams(value: Column | str) -> Column:
    """Return the distinct character trigrams, without padding."""
    return array_distinct(grams(value, 3))


def jaccard(left: Column | str, right: Column | str) -> Column:
    """Return the Jaccard similarity (intersection over union) of two arrays, or null if both are empty."""
    return try_divide(
        array_size(array_intersect(left, right)), array_size(array_union(left, right))
    )


def edit_similarity(left: Column | str, right: Column | str) -> Column:
    """Return 1 - (Levenshtein distance / length of the longer string), or null if both strings are empty."""
    return 1 - try_divide(
        levenshtein(left, right), greatest(F.length(left), F.length(right))
    )
