"""Named queries that run the operators with production settings on a directory of ``<table>.parquet`` datasets.

The tables are ``documents`` (doc_id, text, lang, source, n_chars), ``pages`` (page_id, url, html) and ``labels``
(doc_id, toxic).
"""

import os
from collections.abc import Sequence
from itertools import cycle

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    array_join,
    array_max,
    array_min,
    coalesce,
    col,
    crc32,
    lit,
    lower,
    size,
    sort_array,
)

from placefill.llm import (
    licenses,
    mixing,
    near_duplicates,
    packing,
    quality,
    rows,
    simhash,
    surrogates,
    toxicity,
    url_filter,
)

SURROGATE_KEY_CONF = "spark.placefill.surrogates.secret"
TOKENIZER_FILE = "byte_bpe_50k.json"
TOXICITY_THRESHOLD = 0.7
SOURCE_WEIGHTS = (5, 2, 1)
URL_RULES = (
    ("block", "net", "/"),
    ("allow", "example.net", "/en/"),
    ("block", "example.com", "/de/"),
    ("allow", "org", "/fr/"),
)
BASE_PHRASES = ("under the mit license", "apache license version 2", "cc by nc")

# DuckDB SQL equivalent of url_verdicts.
URL_VERDICTS_SQL = f"""
WITH rules(verdict, host, path) AS (VALUES {", ".join(map(str, URL_RULES))}),
urls AS (
    SELECT page_id,
           translate(regexp_extract(coalesce(url, ''), '://([^/?#]*)', 1),
                     'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS host,
           regexp_extract(coalesce(url, ''), '://[^/?#]*([^?#]*)', 1) AS path
    FROM pages
)
SELECT page_id, urls.host, urls.path, rules.host || rules.path AS rule, coalesce(verdict, 'allow') AS verdict
FROM urls LEFT JOIN rules ON ends_with('.' || urls.host, '.' || rules.host) AND starts_with(urls.path, rules.path)
QUALIFY row_number() OVER (PARTITION BY page_id ORDER BY length(rule) DESC) = 1
"""


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's toxicity with a model trained without the labels of the ``held_out`` third."""
    docs = table(spark, data_dir, "documents")
    held_out = crc32(col("doc_id").cast("string")) % 3 == 1
    model = toxicity.train(docs, table(spark, data_dir, "labels").filter(~held_out))
    predicted = (col("score") >= TOXICITY_THRESHOLD).cast("int")
    return model.score(docs).select(
        "doc_id", held_out.alias("held_out"), "score", predicted.alias("predicted")
    )


def packed_pieces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document chunk's position in the packed training sequences and a checksum of its token ids."""
    chunks = packing.tokenize_and_split(
        table(spark, data_dir, "documents"), get_tokenizer_path()
    )
    return packing.place(
        chunks.select(
            "doc_id", "start", "length", crc32("ids").alias("ids_crc32"), "doc_tokens"
        )
    )


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the number of words each document contributes to the data mix, with its source's size and target."""
    doc_sizes = table(spark, data_dir, "documents").select(
        "doc_id", "source", rows.word_count(col("text")).alias("size")
    )
    usage = mixing.plan_mix(doc_sizes, source_weights, size=col("size")).usage()
    return usage.select("doc_id", "size", "source_size", "target", "taken", "source")


def near_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's fingerprint and the smallest id in its connected component of near-duplicates."""
    components = near_duplicates.find_components(table(spark, data_dir, "documents"))
    return components.withColumn("fingerprint", simhash.to_hex(col("fingerprint")))


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the allow/block verdict and matching rule for each page's URL."""
    verdicts = url_filter.apply_url_rules(
        table(spark, data_dir, "pages"), url_filter.build_rule_table(spark, URL_RULES)
    )
    return verdicts.select("page_id", "host", "path", "rule", "verdict")


def quality_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's word, symbol and repetition counts, and whether it passes the quality rules."""
    docs = table(spark, data_dir, "documents").select("doc_id", "text")
    return quality.Cascade.plan(docs).report(docs).drop("text")


def license_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's declared licenses. The ``base`` columns cover only exact ``BASE_PHRASES`` matches."""

    def format_labels(matches: Column) -> Column:
        return array_join(sort_array(array_distinct(matches["label"])), ",")

    base_matches = F.filter(
        "matches",
        lambda match: (match["edits"] == 0)
        & lower(match["phrase"]).isin(*BASE_PHRASES),
    )
    return licenses.scan(table(spark, data_dir, "documents")).select(
        "doc_id",
        "n_words",
        size(base_matches).cast("bigint").alias("n_base"),
        array_min(base_matches["word"]).alias("first_word"),
        array_max(base_matches["word"]).alias("last_word"),
        format_labels(base_matches).alias("base_labels"),
        format_labels(col("matches")).alias("labels"),
        coalesce(array_max("matches.score"), lit(0.0)).alias("score"),
    )


def pseudonymised_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replace each document's PII and secrets with surrogates, and report the number and kinds of replacements."""
    return surrogates.replace(
        table(spark, data_dir, "documents"), get_surrogate_key(spark)
    ).select(
        "doc_id",
        "text",
        size("replaced").cast("bigint").alias("n_replaced"),
        array_join(sort_array(array_distinct("replaced")), ",").alias("kinds"),
    )


def table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read the named Parquet table from ``data_dir``."""
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def source_weights(sources: Sequence[str | None]) -> mixing.Weights:
    """Assign the default weights to the sources in round-robin order."""
    return dict(zip(sources, cycle(SOURCE_WEIGHTS)))


def get_tokenizer_path(folder: str | None = None) -> str:
    """Return the standard tokenizer's path in ``folder``, which defaults to the TOKENIZER_DIR environment variable."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], TOKENIZER_FILE)


def get_surrogate_key(spark: SparkSession) -> str | None:
    """Return the secret key from the session config, if set. The setting's name makes Spark redact it in logs."""
    return spark.conf.get(SURROGATE_KEY_CONF, None)
