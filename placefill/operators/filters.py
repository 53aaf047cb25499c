"""Filters on computed columns."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import array, explode_outer, isnotnull


def filter_not_null(df: DataFrame, *col_names: str) -> DataFrame:
    """Drop rows with a null in any given column, evaluating each column once and only if earlier ones are non-null.

    Predicate pushdown inlines a column's expression into a plain filter, so regular expressions would run twice
    per row. The ``explode`` acts as an optimizer barrier that prevents this.
    """
    for name in col_names:
        df = df.withColumn(name, explode_outer(array(name))).filter(isnotnull(name))
    return df
