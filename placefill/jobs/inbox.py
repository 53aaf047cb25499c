"""Ingest incoming CSV files. ``inbox`` is a folder of files, or a table with one file per row."""

from functools import partial

from pyspark.sql import SparkSession
from pyspark.sql.functions import array_join, col, count, count_if

from placefill.errors import InputError
from placefill.jobs.result import JobResult, finish_job
from placefill.plans import inbox as inbox_plans
from placefill.plans.inbox import IngestResult
from placefill.plans.locations import build_postcode_lookup
from placefill.session import run_concurrently
from placefill.sources import inputs, outputs
from placefill.sources.formats import LOCATION_SEPARATOR
from placefill.sources.scratch import materialize


def check_inbox(spark: SparkSession, inbox: str, output: str) -> JobResult:
    """Validate all directory and location file headers, and write the rejected files with their missing columns."""
    files_df = materialize(
        inbox_plans.validate_headers(inputs.read_inbox(spark, inbox))
    )
    rejected_df = files_df.filter(~col("accepted")).select(
        "file_id", "file_name", "kind", array_join("missing", " | ").alias("missing")
    )
    return finish_job(
        "check_inbox", files_df, rejected_files=outputs.write_csv(rejected_df, output)
    )


def load_directory_files(spark: SparkSession, inbox: str, output: str) -> JobResult:
    """Write valid directory rows to ``output/rows`` and rejected files and records to ``output/quarantine``."""
    return _store(
        "load_directory_files",
        inbox_plans.directory_delivery(inputs.read_inbox(spark, inbox)),
        output,
    )


def load_location_files(spark: SparkSession, inbox: str, output: str) -> JobResult:
    """Write valid location rows to ``output/rows`` and rejected files and records to ``output/quarantine``."""
    return _store(
        "load_location_files",
        inbox_plans.location_delivery(inputs.read_inbox(spark, inbox)),
        output,
    )


def enrich_inbox(spark: SparkSession, inbox: str, output: str) -> JobResult:
    """Enrich the inbox's locations from its directory files and write them to ``output/enriched``.

    Invalid files and records go to ``output/quarantine``. The job fails if no directory file passes validation.
    """
    files_df = inputs.read_inbox(spark, inbox)
    readers = (inbox_plans.location_delivery, inbox_plans.directory_delivery)
    location_result, directory_result = run_concurrently(
        spark, (partial(reader, files_df) for reader in readers)
    )
    quarantine_metrics = _quarantine(output, location_result, directory_result)
    if inbox_plans.validate_directory_files(files_df).filter("accepted").isEmpty():
        raise InputError(
            f"No directory file in {inbox} is acceptable; see {output}/quarantine"
        )
    enriched_df = inbox_plans.enriched(location_result.rows, directory_result.rows)
    written_count = outputs.write_csv(
        enriched_df, f"{output}/enriched", LOCATION_SEPARATOR
    )
    return finish_job(
        "enrich_inbox", enriched_df, rows_written=written_count, **quarantine_metrics
    )


def read_key_lists(
    spark: SparkSession, inbox: str, locations: str, output: str
) -> JobResult:
    """Write the postcodes from the inbox's lists to ``output/postcodes``, flagging those not in the locations.

    Lists with no header cannot be parsed and are reported in ``output/without_header``.
    """
    files_df = inputs.read_inbox(spark, inbox)
    postcodes_df, metrics = outputs.write_table(
        inbox_plans.flag_new_postcodes(
            files_df, build_postcode_lookup(inputs.read_loads(spark, locations))
        ),
        f"{output}/postcodes",
        lines=count("*"),
        new_lines=count_if("is_new"),
    )
    missing_header_df = (
        inbox_plans.parse_key_lists(files_df)
        .filter(col("header_line") == 0)
        .select("file_id", "file_name")
    )
    missing_header_count = outputs.write_csv(
        missing_header_df, f"{output}/without_header"
    )
    return finish_job(
        "read_key_lists",
        postcodes_df,
        lists_without_header=missing_header_count,
        **metrics,
    )


def _store(job_name: str, result: IngestResult, output: str) -> JobResult:
    valid_df, metrics = outputs.write_table(
        result.rows, f"{output}/rows", rows_written=count("*")
    )
    return finish_job(job_name, valid_df, **metrics, **_quarantine(output, result))


def _quarantine(
    output: str, first_result: IngestResult, *other_results: IngestResult
) -> dict[str, int]:
    quarantine_df = first_result.quarantine
    for result in other_results:
        quarantine_df = quarantine_df.unionByName(result.quarantine)
    _, metrics = outputs.write_table(
        quarantine_df,
        f"{output}/quarantine",
        rejected_files=count_if(col("record_no").isNull()),
        rejected_records=count("record_no"),
    )
    return metrics
