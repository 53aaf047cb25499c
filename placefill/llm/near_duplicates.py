"""Cluster near-duplicate documents into connected components by the Hamming distance of their SimHashes."""

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    isnull,
    min_by,
    to_json,
    xxhash64,
)

from placefill.functions import columns
from placefill.llm import ball_hashing, rows, simhash
from placefill.operators.graph import connected_components
from placefill.operators.lookup import Lookup
from placefill.sources.scratch import materialize

SHINGLE_WORDS = 3
MAX_DISTANCE = 3


def fingerprint(text: Column, shingle_words: int = SHINGLE_WORDS) -> Column:
    """Compute the SimHash: the bits set in the XXH64 of more than half of all shingles, counting duplicates.

    Only A-Z are lowercased, and words are split on ASCII whitespace only. A text with fewer than ``shingle_words``
    words forms a single shingle. A text that is null or has no words gets fingerprint 0.
    """

    def fingerprint_text(text: str) -> int:
        hashes = simhash.shingle_hashes(text.encode().lower().split(), shingle_words)
        return simhash.compute_simhash(hashes, np.ones(len(hashes)))

    return simhash.fingerprint_column(text, fingerprint_text)


def find_components(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
) -> DataFrame:
    """Return ``doc_id, fingerprint, component_id`` for each ``doc_id, text`` row; other columns are ignored.

    Documents are connected if their fingerprints differ by at most ``max_distance`` bits. ``component_id`` is the
    smallest id in the connected component, including the row's own. Texts without words are matched like any
    other, and duplicate rows are preserved. ``component_id`` is null only if all ids in the component are null.
    Empty input produces an empty result.
    """
    component_id = coalesce("leader.doc_id", "document.doc_id").alias("component_id")
    return _with_representatives(docs, shingle_words, max_distance).select(
        "document.doc_id", "fingerprint", component_id
    )


def deduplicate(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
) -> DataFrame:
    """Keep exactly one row per component (see :func:`find_components`), preserving all columns regardless of name.

    The row with the smallest id is kept. Ties are broken by text hash, then by the remaining columns.
    """
    clustered_df = _with_representatives(docs, shingle_words, max_distance).dropna(
        subset="leader"
    )
    duplicates = clustered_df.groupBy(
        "document", (col("document") == col("leader")).alias("leads")
    ).count()
    duplicates = Lookup.build(
        duplicates.filter("NOT leads OR count > 1").drop("count"), "document"
    )
    tied_representatives = Lookup.build(duplicates.rows.filter("leads"), "document")

    keyed_df = rows.wrap_rows(docs, document=_document_key())
    deduped_df = duplicates.attach(keyed_df, "left_anti")
    if tied_representatives.count:
        tied_df = tied_representatives.attach(keyed_df, "left_semi")
        deduped_df = deduped_df.unionByName(
            tied_df.groupBy("document").agg(min_by("row", to_json("row")).alias("row"))
        )
    return deduped_df.select("row.*")


def _document_key() -> Column:
    """Build a composite key that identifies and orders documents, even when ids are null or duplicated."""
    return columns.struct(
        unnamed=isnull("doc_id"), doc_id=col("doc_id"), text_hash=xxhash64("text")
    )


def _with_representatives(
    docs: DataFrame, shingle_words: int, max_distance: int
) -> DataFrame:
    """Return ``document, fingerprint, leader``; ``leader`` is the component's smallest key, or null for singletons.

    Rows with the same fingerprint are aggregated before any other shuffle, and the text is never shuffled.
    """
    hashed_df = docs.select(
        _document_key().alias("document"),
        fingerprint(col("text"), shingle_words).alias("fingerprint"),
    )
    hashed_df = materialize(hashed_df)
    distinct_df = hashed_df.groupBy("fingerprint").agg(
        F.min("document").alias("first"), count("*").alias("copies")
    )
    distinct_df = materialize(distinct_df)

    components = connected_components(
        materialize(ball_hashing.find_spanning_edges(distinct_df, max_distance))
    )
    members_df = (
        components.renamed(node="fingerprint")
        .attach(distinct_df, skewed=False)
        .filter("component IS NOT NULL OR copies > 1")
        .withColumn("component", coalesce("component", "fingerprint"))
    )
    representatives = Lookup.build(
        members_df.groupBy("component").agg(F.min("first").alias("leader")), "component"
    )
    return Lookup.build(
        representatives.attach(members_df).select("fingerprint", "leader"),
        "fingerprint",
    ).attach(hashed_df)
