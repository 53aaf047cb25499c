"""Write small summary outputs for users and crawlers: postcode lists, cardinality sketches and a Bloom filter."""

from pyspark.sql import SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import count, count_if, desc, octet_length

from placefill.jobs.result import JobResult, finish_job
from placefill.operators.bloom import BloomFilter
from placefill.plans import reports, sketches
from placefill.plans.directory import filter_valid_postcodes
from placefill.plans.locations import aggregate_by_postcode
from placefill.sources import inputs, outputs
from placefill.sources.filesystem import HadoopPath
from placefill.sources.scratch import materialize


def list_postcodes(spark: SparkSession, locations: str, output: str) -> JobResult:
    """Write the locations' valid Dutch postcodes with their row counts. These are the postcodes a crawl keeps."""
    postcodes = materialize(aggregate_by_postcode(inputs.read_loads(spark, locations)))
    return finish_job(
        "list_postcodes",
        postcodes,
        postcodes=outputs.write_csv(postcodes.orderBy("pc6"), output),
    )


def list_unmatched(
    spark: SparkSession, locations: str, directory: str, lookups: str, output: str
) -> JobResult:
    """Write the location postcodes missing from both directories, by descending row count, for manual review."""
    loads = inputs.read_loads(spark, locations)
    entries = inputs.read_directory(spark, directory)
    unmatched = materialize(
        reports.unmatched_postcodes(loads, entries, inputs.read_lookups(spark, lookups))
    )
    row_count = outputs.write_csv(
        unmatched.orderBy(desc("location_rows"), "pc6"), output
    )
    return finish_job("list_unmatched", unmatched, postcodes=row_count)


def sketch_postcodes(spark: SparkSession, locations: str, output: str) -> JobResult:
    """Write monthly postcode sketches, and use them to estimate the distinct count per month and overall."""
    monthly_sketches, report = outputs.write_table(
        sketches.build_monthly_sketches(inputs.read_loads(spark, locations)),
        output,
        periods=count("*"),
        largest_sketch_bytes=F.max(octet_length("sketch")),
    )
    return finish_job(
        "sketch_postcodes",
        sketches.estimate_distinct_postcodes(monthly_sketches),
        **report
    )


def build_prefilter(spark: SparkSession, locations: str, output: str) -> JobResult:
    """Write a Bloom filter of the location postcodes for use by crawlers, at under two bytes per postcode."""
    bloom_filter = BloomFilter.build(inputs.read_loads(spark, locations), "pc6")
    # Write a single file: even all 6,760,000 possible postcodes would take only 11 MB.
    blocks, _ = outputs.write_table(
        bloom_filter.blocks.repartition(1).sortWithinPartitions("block"), output
    )
    size_bytes = sum(
        entry.size for entry in HadoopPath(spark, output).entries("part-*")
    )
    return finish_job(
        "build_prefilter",
        blocks,
        blocks=bloom_filter.block_count,
        stored_bytes=size_bytes,
    )


def screen_directory(
    spark: SparkSession, directory: str, prefilter: str, output: str
) -> JobResult:
    """Write the directory's postcodes, flagging possible location matches according to a saved Bloom filter."""
    valid_entries = filter_valid_postcodes(inputs.read_directory(spark, directory))
    bloom_filter = BloomFilter.from_blocks(spark.read.parquet(prefilter))
    flagged = bloom_filter.flag(
        valid_entries.groupBy("pc6").agg(count("*").alias("entries")),
        "pc6",
        "maybe_known",
    )
    table, report = outputs.write_table(
        flagged, output, postcodes=count("*"), maybe_known=count_if("maybe_known")
    )
    return finish_job("screen_directory", table, **report)
