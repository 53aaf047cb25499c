"""Match URLs against host and path allow/block rules using only built-in functions, without shuffling the pages."""

from collections.abc import Iterable
from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_max,
    call_function,
    coalesce,
    col,
    collect_set,
    concat,
    explode,
    from_json,
    inline,
    isnull,
    left,
    length,
    lit,
    regexp_extract,
    size,
    split,
    struct,
    to_json,
    transform,
    translate,
    when,
)

from placefill.errors import InputError
from placefill.functions import columns
from placefill.llm import rows
from placefill.llm.bloom_cascade import MAX_BYTES, BloomCascade

ALLOW, BLOCK = "allow", "block"

# The maximum DNS name length and a common browser limit. These bound the number of candidate keys per URL.
MAX_RULE_HOST, MAX_RULE_PATH = 253, 2048


def build_rule_table(
    spark: SparkSession, rules: Iterable[tuple[str, str, str]]
) -> DataFrame:
    """Build a DataFrame from a short list of ``(verdict, host, path)`` rules. Prefer reading long lists from files."""
    entries = array(*(struct(*map(lit, rule)) for rule in rules))
    return spark.range(1).select(
        inline(
            entries.cast("array<struct<verdict: string, host: string, path: string>>")
        )
    )


def apply_url_rules(
    pages: DataFrame, rules: DataFrame, default: str = ALLOW, max_bytes: int = MAX_BYTES
) -> DataFrame:
    """Add the URL's ``host`` and ``path``, the best matching ``rule`` (if any) and the ``verdict`` to each page.

    ``rules`` has ``verdict, host, path``. A rule matches its host and all subdomains when its path is a prefix of
    the URL's path; a null path matches any path. The longest rule takes precedence, and block rules win ties.
    Malformed rules raise ``InputError``.

    The host runs from the first '://' to the next '/', '?' or '#', with A-Z lowercased. A URL that is null or has
    no '://' gets an empty host and path and the default verdict. Rows are evaluated independently, regardless of
    length or duplicates. Existing columns are preserved unless they share a name with one of the four output
    columns. Either input may be empty.

    Each combination of host suffix and path prefix that could match a rule is a candidate key. One Bloom filter
    cascade, exact for these pages' keys, tests whether a key has a rule; a second, exact for the rule keys, tests
    whether that rule blocks. The pages must therefore not change until the result has been read.
    """
    keyed_rules = rules.select(
        "verdict",
        _ascii_lower(col("host")).alias("host"),
        coalesce("path", lit("")).alias("path"),
    ).withColumn("key", concat("host", "path"))
    url = coalesce("url", lit(""))
    parsed = rows.wrap_rows(
        pages,
        host=_ascii_lower(regexp_extract(url, "://([^/?#]*)", 1)),
        path=regexp_extract(url, "://[^/?#]*([^?#]*)", 1),
    )
    keys = transform(
        _distinct_rule_lengths(keyed_rules),
        lambda lengths: concat(
            call_function("substring_index", col("host"), lit("."), -lengths["labels"]),
            left("path", lengths["characters"]),
        ),
    )
    rule_filter = BloomCascade.build(
        keyed_rules, parsed.select(explode(keys).alias("key")), max_bytes
    )
    block_filter = BloomCascade.build(
        keyed_rules.filter(col("verdict") == BLOCK), keyed_rules, max_bytes
    )

    def rank_rule(key: Column) -> Column:
        return columns.struct(
            length=length(key), blocks=block_filter.contains(key), key=key
        )

    matched = parsed.withColumn(
        "best", array_max(transform(F.filter(keys, rule_filter.contains), rank_rule))
    )
    verdict = (
        when(isnull("best"), default).when(col("best.blocks"), BLOCK).otherwise(ALLOW)
    )
    return rows.unwrap_rows(
        matched,
        struct("host", "path", col("best.key").alias("rule"), verdict.alias("verdict")),
    )


def _ascii_lower(host: Column) -> Column:
    return translate(host, ascii_uppercase, ascii_lowercase)


def _distinct_rule_lengths(rules: DataFrame) -> Column:
    """Validate the rules and return their distinct lengths, in host ``labels`` and path ``characters``."""
    is_valid = (
        col("verdict").isin(ALLOW, BLOCK)
        & col("host").rlike(rf"\A[^/?#]{{1,{MAX_RULE_HOST}}}\z")
        & col("path").rlike(rf"\A(/[^?#]{{0,{MAX_RULE_PATH - 1}}})?\z")
    ).eqNullSafe(True)
    lengths = columns.struct(
        labels=size(split("host", r"\.")), characters=length("path")
    )
    lengths_json, malformed = rules.agg(
        to_json(collect_set(when(is_valid, lengths))),
        F.min(when(~is_valid, struct("verdict", "host", "path"))),
    ).first()
    if malformed:
        raise InputError(
            f"A rule needs a verdict, a host and a path that is empty or starts with '/': {malformed}"
        )
    return from_json(lit(lengths_json), "array<struct<labels: int, characters: int>>")
