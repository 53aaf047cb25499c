"""Exact nearest-neighbor search by edit similarity, matching each typed text to a known text with the same key."""

import logging

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_distinct,
    array_min,
    call_function,
    ceil,
    coalesce,
    col,
    collect_list,
    concat,
    count_if,
    explode,
    explode_outer,
    floor,
    greatest,
    inline,
    isnull,
    left,
    lit,
    pmod,
    regexp_extract_all,
    sequence,
    size,
    sort_array,
    struct,
    substr,
    transform,
    try_divide,
    when,
    xxhash64,
    zeroifnull,
)

from placefill.functions import arrays, similarity
from placefill.operators.lookup import Lookup
from placefill.operators.ordered import first_per_key
from placefill.operators.sizing import spread
from placefill.sources.scratch import materialize, materialize_measured

# Longer texts skip the single-edit index, whose cost is quadratic in text length.
_MAX_INDEXED_LENGTH = 100

# Shorter segments tolerate more edits but produce more candidates. The empty segment matches every text.
_SEGMENT_LENGTHS = (6, 4, 3, 2, 0)

# Keeps floating-point error from making a bound too strict.
_EPSILON = 1e-6

_log = logging.getLogger("placefill")


def find_closest_text(
    typed: DataFrame,
    known: DataFrame,
    skew_threshold: int = 1024,
    block_size: int = 256,
) -> DataFrame:
    """Match each distinct ``key, typed`` row to its closest ``key, known`` row, as ``key, typed, known, similarity``.

    Keys and texts must be non-empty strings. Similarity is ``1 - edit distance / longer length``, and ties go to
    the smallest known text. ``known`` and ``similarity`` are null for a key with no known texts.

    The per-key cross join is never materialized. A regular key has its known texts collected into one array,
    which is scanned for each typed text. A key with more than ``skew_threshold`` known texts is searched in
    stages: exact matches, then single-edit matches, then candidates sharing progressively shorter segments. The
    search for a text stops once no remaining candidate can beat its best match. Known texts that contain a given
    segment are grouped into blocks of about ``block_size``.
    """
    typed, known = (materialize(df.distinct()) for df in (typed, known))
    skewed_keys = Lookup.build(
        known.groupBy("key").count().filter(col("count") > skew_threshold), "key"
    )
    if skewed_keys.count == 0:
        return _search_regular_keys(typed, known)
    regular = (skewed_keys.attach(df, "left_anti") for df in (typed, known))
    skewed = (skewed_keys.attach(df, "left_semi") for df in (typed, known))
    return _search_regular_keys(*regular).unionByName(
        _search_skewed_keys(*skewed, block_size)
    )


def _search_regular_keys(typed: DataFrame, known: DataFrame) -> DataFrame:
    candidates = Lookup.build(
        known.groupBy("key").agg(collect_list("known").alias("options")), "key"
    )
    return _select_best_candidate(
        candidates.attach(spread(typed, "key", "typed")), lit(0)
    )


def _search_skewed_keys(
    typed: DataFrame, known: DataFrame, block_size: int
) -> DataFrame:
    self_matches = known.select(
        "key", col("known").alias("typed"), "known", lit(1.0).alias("similarity")
    )
    exact_matches = self_matches.join(typed, ["key", "typed"], "left_semi")
    near_matches = _best_within_one_edit(
        typed.join(self_matches, ["key", "typed"], "left_anti"), known
    )

    # ``unseen_edits`` is a lower bound on the edit distance to any candidate not yet compared.
    matches = near_matches.withColumn(
        "unseen_edits", when(F.length("typed") < _MAX_INDEXED_LENGTH, 2).otherwise(1)
    )
    is_pending = coalesce(_max_candidate_edits() >= col("unseen_edits"), lit(True))
    resolved = exact_matches
    for length in _SEGMENT_LENGTHS:
        matches, metrics = materialize_measured(matches, open=count_if(is_pending))
        if not metrics["open"]:
            break
        resolved = resolved.unionByName(
            matches.filter(~is_pending).drop("unseen_edits")
        )
        matches = _refine_matches(matches.filter(is_pending), known, length, block_size)
    return resolved.unionByName(matches.drop("unseen_edits"))


def _max_candidate_edits() -> Column:
    """Return the maximum edit distance at which a candidate can still tie the current match, or null if unbounded."""
    return floor(
        try_divide(F.length("typed") * (1 - col("similarity")), "similarity") + _EPSILON
    )


def _best_within_one_edit(typed: DataFrame, known: DataFrame) -> DataFrame:
    """Match by symmetric delete: texts one edit apart are equal after deleting at most one character from each."""

    def hash_variants(df: DataFrame, text_col: str) -> DataFrame:
        text = col(text_col)
        positions = sequence(
            lit(0),
            when(F.length(text) <= _MAX_INDEXED_LENGTH, F.length(text)).otherwise(0),
        )
        variant = concat(left(text, col("at") - 1), substr(text, col("at") + 1))
        deletions = spread(df, "key", text_col).withColumn("at", explode(positions))
        return deletions.select("key", text_col, xxhash64(variant).alias("variant"))

    pairs = Lookup.build(hash_variants(known, "known"), "key", "variant").attach(
        hash_variants(typed, "typed")
    )
    return _select_best_match(
        pairs.select(
            "key",
            "typed",
            "known",
            similarity.edit_similarity("typed", "known").alias("similarity"),
        )
    )


def _refine_matches(
    matches: DataFrame, known: DataFrame, length: int, block_size: int
) -> DataFrame:
    """Refine the matches using known texts that contain one of the typed text's rarest segments of ``length``.

    An edit changes at most one of a text's disjoint segments, so a candidate missing n of them is at least n
    edits away. Frequent segments are probed only when doing so completes the search.
    """
    ngrams = array_distinct(similarity.grams("known", length)) if length else lit([""])
    disjoint_segments = (
        regexp_extract_all("typed", lit(f"(?s).{{{length}}}"), 0)
        if length
        else lit([""])
    )
    postings = spread(known, "key", "known").withColumn("segment", explode(ngrams))
    counts = Lookup.build(postings.groupBy("key", "segment").count(), "key", "segment")
    block_count = ceil(col("count") / block_size)

    rarest_first = sort_array(
        collect_list(struct(zeroifnull("count").alias("count"), "segment"))
    )
    completes_search = lit(not length) | (_max_candidate_edits() < size("segments"))

    def should_probe(entry: Column, rank: Column) -> Column:
        is_needed = entry["segment"].isNotNull() & coalesce(
            rank <= _max_candidate_edits(), lit(True)
        )
        return is_needed & (completes_search | (entry["count"] <= block_size))

    plans, metrics = materialize_measured(
        counts.attach(matches.withColumn("segment", explode_outer(disjoint_segments)))
        .groupBy(*matches.columns)
        .agg(rarest_first.alias("segments"))
        .withColumn("segments", F.filter("segments", should_probe))
        .withColumn("unseen_edits", greatest("unseen_edits", size("segments"))),
        texts=F.count("*"),
        candidates=F.sum(
            aggregate(
                "segments.count",
                lit(0).cast("bigint"),
                lambda total, count: total + count,
            )
        ),
    )
    _log.info("Segments of %d characters: %s", length, metrics)

    blocks = counts.attach(postings).groupBy(
        "key", "segment", pmod(xxhash64("known"), block_count).alias("block")
    )
    blocks = Lookup.build(
        blocks.agg(collect_list("known").alias("options")), "key", "segment", "block"
    )
    probes = plans.select(
        "key", "typed", "similarity", inline(array_distinct("segments"))
    )
    probes = probes.withColumn("block", explode(arrays.span(lit(0), block_count)))
    joined = blocks.attach(spread(probes, "typed", "block"), "inner")
    candidates = _select_best_candidate(joined, zeroifnull("similarity"))
    best = _select_best_match(
        plans.drop("segments").unionByName(candidates, allowMissingColumns=True),
        bound=F.max("unseen_edits"),
    )
    return best.drop("unseen_edits").withColumnRenamed("bound", "unseen_edits")


def _select_best_candidate(df: DataFrame, min_similarity: Column) -> DataFrame:
    """Select the most similar text in each row's ``options``, or nulls if none reaches ``min_similarity``."""

    def score_candidate(text: Column) -> Column:
        max_length = greatest(F.length("typed"), F.length(text))
        max_edits = floor(max_length * (1 - min_similarity) + _EPSILON).cast("int")
        return arrays.bind(
            call_function("levenshtein", col("typed"), text, max_edits),
            lambda edits: when(
                edits >= 0,
                struct((edits / max_length).alias("unlike"), text.alias("known")),
            ),
        )

    best = df.withColumn("best", array_min(transform("options", score_candidate)))
    return best.select(
        "key", "typed", "best.known", (1 - col("best.unlike")).alias("similarity")
    )


def _select_best_match(matches: DataFrame, **aggregates: Column) -> DataFrame:
    return first_per_key(
        matches,
        ["key", "typed"],
        [isnull("known"), -col("similarity"), "known"],
        **aggregates,
    )
