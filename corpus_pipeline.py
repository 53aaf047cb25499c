"""Pipeline that transforms raw documents into packed training sequences.

Each stage is materialized as Parquet in the shared directory and read back by the next, so losing an executor only
recomputes part of one stage. Every stage except the last preserves the ``documents`` columns and any extra columns,
regardless of their names. Texts are never truncated, and empty input produces empty output.
"""

import argparse
import json

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, crc32, length, lit, struct

from placefill.llm import mixing, near_duplicates, packing, quality, queries, surrogates
from placefill.session import build_session
from placefill.sources import outputs
from placefill.sources.scratch import materialize, temporary_tables


def drop_junk(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep documents that pass all per-document quality rules. Null and empty texts are dropped."""
    return quality.Cascade.plan(docs).keep(docs)


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove exact duplicates, near duplicates and repeated rows, keeping the smallest id per group (nulls last)."""
    return near_duplicates.deduplicate(docs, shingle_words=3, max_distance=3)


def replace_personal_data(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Replace PII and secrets with surrogates. All rows are kept, and null and empty texts are unchanged."""
    return _restore_with_updated_text(
        surrogates.replace(
            _stash_unused_columns(docs, "text"), queries.get_surrogate_key(spark)
        )
    )


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Sample whole documents in mix order, each up to three times, until their source reaches its target.

    A null source is treated as a separate source. Texts with no words are never sampled.
    """
    mix = mixing.plan_mix(
        _stash_unused_columns(docs, "doc_id", "source", "text"), queries.source_weights
    )
    return _restore_with_updated_text(mix.documents().orderBy("slot", "offset"))


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack each row with its neighbours in the mix and return its chunks with their token ids and positions.

    A null or empty text yields only the EOS token. Duplicate rows are packed once per occurrence.
    """
    return packing.pack_in_order(docs, queries.get_tokenizer_path()).withColumn(
        "ids_crc32", crc32("ids")
    )


STAGES = [
    ("quality_rules", drop_junk),
    ("near_dedup", drop_near_duplicates),
    ("pii_surrogates", replace_personal_data),
    ("source_mix", mix_sources),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages in order on the ``documents`` table in ``sf_dir``."""
    docs = queries.table(spark, sf_dir, "documents")
    for _, stage in STAGES:
        docs = materialize(stage(spark, docs, sf_dir))
    return docs


def main() -> None:
    """Build training sequences from ``documents``, write them as Parquet and print sequence and token counts."""
    parser = argparse.ArgumentParser(
        description="Clean, deduplicate, pseudonymise, mix and pack documents."
    )
    parser.add_argument(
        "--data-dir", required=True, help="folder with documents.parquet"
    )
    parser.add_argument(
        "--output",
        required=True,
        help="folder to write to; earlier output in it is replaced",
    )
    args = parser.parse_args()
    spark = build_session("placefill corpus")
    with temporary_tables(spark):
        sequences = packing.build_sequences(run(spark, args.data_dir))
        _, report = outputs.write_table(
            sequences, args.output, sequences=count("*"), tokens=F.sum("n_tokens")
        )
    print(json.dumps(report))


def _stash_unused_columns(docs: DataFrame, *required_columns: str) -> DataFrame:
    """Select the columns an operator needs and preserve the original row, with its text blanked, in a struct."""
    return docs.select(
        struct("*").withField("text", lit("")).alias("aside"), *required_columns
    )


def _restore_with_updated_text(result_df: DataFrame) -> DataFrame:
    """Restore the stashed rows with the operator's output text, recomputing ``n_chars`` if present."""
    row = col("aside").withField("text", col("text"))
    if "n_chars" in result_df.schema["aside"].dataType.names:
        row = row.withField("n_chars", length("text").cast("bigint"))
    return result_df.select(row.alias("row")).select("row.*")


if __name__ == "__main__":
    main()
