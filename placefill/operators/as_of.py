"""As-of (point-in-time) join: match each fact to the version of its key in effect at the fact's timestamp."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, collect_list, sort_array, struct, xxhash64

from placefill.functions import arrays
from placefill.operators.lookup import Lookup
from placefill.operators.ordered import with_running_aggregate
from placefill.sources.scratch import materialize


def as_of_join(
    facts: DataFrame,
    versions: DataFrame,
    key: str,
    fact_time: str,
    version_time: str,
    max_array_size: int = 64,
) -> DataFrame:
    """Join each fact to the latest version at or before its timestamp, with nulls if there is none.

    ``versions`` must have at most one row per key and timestamp, both non-null. Each fact matches at most one
    row. Keys with up to ``max_array_size`` versions have them collected into an array and use a regular lookup
    join. For keys with more, facts and versions are unioned and sorted by time instead.
    """
    versions = materialize(versions)
    value_cols = [name for name in versions.columns if name not in (key, version_time)]
    versions = versions.select(key, struct(version_time, *value_cols).alias("_version"))

    skewed_keys = Lookup.build(
        versions.groupBy(key).count().filter(col("count") > max_array_size), key
    )
    if skewed_keys.count == 0:
        joined = _join_packed(facts, versions, key, fact_time, version_time)
    else:
        regular = (skewed_keys.attach(df, "left_anti") for df in (facts, versions))
        skewed = (skewed_keys.attach(df, "left_semi") for df in (facts, versions))
        joined = _join_packed(*regular, key, fact_time, version_time).unionByName(
            _join_sorted(*skewed, key, fact_time, version_time)
        )
    return joined.select(*facts.columns, "_version.*")


def _join_packed(
    facts: DataFrame, versions: DataFrame, key: str, fact_time: str, version_time: str
) -> DataFrame:
    versions_desc = versions.groupBy(key).agg(
        sort_array(collect_list("_version"), asc=False).alias("_versions")
    )
    effective_version = arrays.find_first(
        col("_versions"), lambda version: version[version_time] <= col(fact_time)
    )
    return (
        Lookup.build(versions_desc, key)
        .attach(facts)
        .select(*facts.columns, effective_version.alias("_version"))
    )


def _join_sorted(
    facts: DataFrame, versions: DataFrame, key: str, fact_time: str, version_time: str
) -> DataFrame:
    # Versions have a null tiebreaker, so they sort before facts with the same timestamp.
    fact_events = facts.withColumns(
        {"_time": col(fact_time), "_tie": xxhash64(*facts.columns)}
    )
    version_events = versions.withColumn("_time", col("_version")[version_time])
    events = fact_events.unionByName(version_events, allowMissingColumns=True)
    merged = with_running_aggregate(
        events, [key], ["_time", "_tie"], "_in_force", F.max, col("_version")
    )
    return merged.filter(col("_tie").isNotNull()).select(
        *facts.columns, col("_in_force").alias("_version")
    )
