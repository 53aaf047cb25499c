"""Row-level helpers for array columns."""

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_position,
    get,
    sequence,
    sort_array,
    struct,
    transform,
    when,
)


def bind(value: Column, func: Callable[[Column], Column]) -> Column:
    """Return ``func(value)``, evaluating ``value`` only once.

    Spark does not eliminate common subexpressions inside lambdas or conditional branches, so an expensive
    expression would otherwise be re-evaluated each time ``func`` references it.
    """
    return transform(array(value), lambda x: func(x))[0]


def span(start: Column, end: Column) -> Column:
    """Return the integers from ``start`` (inclusive) to ``end`` (exclusive), or null if either is null."""
    return when(start < end, sequence(start, end - 1)).when(start >= end, array())


def find_first(items: Column, predicate: Callable[[Column], Column]) -> Column:
    """Return the first item that satisfies the predicate, or null."""
    return get(F.filter(items, predicate), 0)


def find_index(items: Column, predicate: Callable[[Column], Column]) -> Column:
    """Return the zero-based index of the first item that satisfies the predicate, or -1."""
    return (array_position(transform(items, predicate), True) - 1).cast("int")


def distinct_by(items: Column, field: str) -> Column:
    """Deduplicate structs by a non-null field, keeping first occurrences in input order. O(n log n) per array."""
    sorted_entries = sort_array(
        transform(
            items,
            lambda item, i: struct(
                item[field].alias("value"), i.alias("index"), item.alias("item")
            ),
        )
    )
    first_occurrences = bind(
        sorted_entries,
        lambda entries: F.filter(
            entries,
            lambda entry, i: ~entry["value"].eqNullSafe(get(entries, i - 1)["value"]),
        ),
    )
    return sort_array(
        transform(first_occurrences, lambda entry: entry.dropFields("value"))
    )["item"]
