"""Parse incoming text files, one per row, into validated tables and quarantine invalid files and records.

Files are parsed in parallel, each against its own header, so thousands of them need only one Spark job.
"""

from collections.abc import Mapping
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    array_except,
    array_join,
    array_position,
    col,
    concat,
    expr,
    get,
    lit,
    lower,
    posexplode,
    posexplode_outer,
    size,
    split,
    struct,
    when,
)

from placefill.functions import arrays, csv_text, postcodes, text
from placefill.operators.lookup import Lookup
from placefill.operators.sizing import spread
from placefill.plans import directory, enrichment
from placefill.sources import formats
from placefill.sources.scratch import materialize

# Each file starts as one row. Its records are repartitioned in chunks so that a large file spans many tasks.
_RECORDS_PER_CHUNK = 1000


@dataclass(frozen=True)
class IngestResult:
    """The valid rows for one file type, and the quarantined files and records, each with a ``reason``."""

    rows: DataFrame
    quarantine: DataFrame


def validate_directory_files(inbox: DataFrame) -> DataFrame:
    """Validate directory files, adding the ``header``, its ``missing`` required columns and an ``accepted`` flag."""
    required_columns = lit(list(formats.DIRECTORY_HEADER.values()))
    missing_columns = array_except(required_columns, "header")
    return _validate_files(
        inbox,
        "directory",
        formats.DIRECTORY_SUFFIX,
        formats.DIRECTORY_SEPARATOR,
        missing_columns,
    )


def validate_location_files(inbox: DataFrame) -> DataFrame:
    """Validate location files like :func:`validate_directory_files`, requiring only a postcode column."""
    keyword = formats.LOCATION_HEADER_KEYWORDS["postcode"]
    missing_columns = when(_find_header_index(keyword) < 0, lit([keyword])).otherwise(
        array()
    )
    return _validate_files(
        inbox,
        "locations",
        formats.LOCATION_SUFFIX,
        formats.LOCATION_SEPARATOR,
        missing_columns,
    )


def validate_headers(inbox: DataFrame) -> DataFrame:
    """Return the header validation result for every directory and location file."""
    return (
        validate_directory_files(inbox)
        .unionByName(validate_location_files(inbox))
        .drop("body")
    )


def directory_delivery(inbox: DataFrame) -> IngestResult:
    """Ingest the directory files, resolving their five columns by exact header name."""
    positions = {
        name: (array_position("header", header_name) - 1).cast("int")
        for name, header_name in formats.DIRECTORY_HEADER.items()
    }
    return _ingest_files(
        validate_directory_files(inbox), formats.DIRECTORY_SEPARATOR, positions
    )


def location_delivery(inbox: DataFrame) -> IngestResult:
    """Ingest the location files, resolving columns by header substring and ``second_cell`` by position."""
    positions = {
        name: _find_header_index(keyword)
        for name, keyword in formats.LOCATION_HEADER_KEYWORDS.items()
    }
    return _ingest_files(
        validate_location_files(inbox),
        formats.LOCATION_SEPARATOR,
        {**positions, "second_cell": lit(1)},
    )


def enriched(location_rows: DataFrame, directory_rows: DataFrame) -> DataFrame:
    """Enrich each ingested location with the top-ranked ingested directory row for its postcode."""
    pc6 = postcodes.pc6(col("postcode"))
    entries = directory_rows.withColumns(
        {"pc6": pc6, "entry_id": struct("file_id", "record_no")}
    )
    top_entries = directory.deduplicate_by_postcode(entries).withColumn(
        "file_id", col("entry_id.file_id")
    )
    directory_lookup = Lookup.build(
        enrichment.select_directory_values(top_entries, "file_id"), "pc6"
    )
    return enrichment.with_directory(
        location_rows.select("file_id", "record_no", "postcode"), directory_lookup
    )


def parse_key_lists(inbox: DataFrame) -> DataFrame:
    """Split each postcode list into ``lines`` and add its 1-based ``header_line``, or 0 if it has no header."""
    key_lists = inbox.filter(col("file_name").endswith(formats.KEY_LIST_SUFFIX)).select(
        "file_id",
        "file_name",
        split(csv_text.strip_bom(text.null_to_empty("body")), r"\r?\n").alias("lines"),
    )
    header_index = arrays.find_index(
        col("lines"), lambda line: lower(text.trim(line)) == formats.KEY_LIST_HEADER
    )
    return key_lists.withColumn("header_line", header_index + 1)


def explode_key_lists(inbox: DataFrame) -> DataFrame:
    """Return ``file_id, line_no, postcode, pc6`` for the non-blank lines after each list's header."""
    return (
        parse_key_lists(inbox)
        .filter(col("header_line") > 0)
        .select(
            "file_id",
            "header_line",
            posexplode_outer("lines").alias("index", "postcode"),
        )
        .filter((col("index") >= col("header_line")) & ~text.is_blank("postcode"))
        .select(
            "file_id",
            (col("index") + 1).cast("bigint").alias("line_no"),
            "postcode",
            postcodes.pc6(col("postcode")).alias("pc6"),
        )
    )


def flag_new_postcodes(inbox: DataFrame, known_postcodes: Lookup) -> DataFrame:
    """Add an ``is_new`` flag to the output of :func:`explode_key_lists`; it is null for invalid postcodes."""
    is_new = when(col("pc6").isNotNull(), ~col("known"))
    return (
        known_postcodes.flag(explode_key_lists(inbox), "known")
        .withColumn("is_new", is_new)
        .drop("known")
    )


def _find_header_index(keyword: str) -> Column:
    return arrays.find_index(
        col("header"), lambda header_name: lower(header_name).contains(keyword)
    )


def _validate_files(
    inbox: DataFrame, kind: str, suffix: str, separator: str, missing_columns: Column
) -> DataFrame:
    header = arrays.bind(
        csv_text.first_record("body", separator),
        lambda record: when(record != "", csv_text.cells(record, separator)).otherwise(
            array()
        ),
    )
    return (
        inbox.filter(col("file_name").endswith(suffix))
        .withColumns({"kind": lit(kind), "header": header})
        .withColumn("missing", missing_columns)
        .withColumn("accepted", size("missing") == 0)
    )


def _ingest_files(
    files: DataFrame, separator: str, positions: Mapping[str, Column]
) -> IngestResult:
    accepted_files = files.filter("accepted").select(
        "file_id",
        "file_name",
        "body",
        size("header").alias("header_cells"),
        struct(*(position.alias(name) for name, position in positions.items())).alias(
            "position"
        ),
    )
    raw_records = accepted_files.select(
        "*",
        posexplode(csv_text.records("body", separator)).alias("record_no", "record"),
    )
    records = materialize(
        spread(
            raw_records.filter(col("record_no") > 0),
            "file_id",
            expr(f"record_no div {_RECORDS_PER_CHUNK}"),
        )
        .withColumn("cells", csv_text.cells(col("record"), separator))
        .select(
            "file_id",
            col("record_no").cast("bigint"),
            "file_name",
            *(
                csv_text.value(get("cells", col("position")[name])).alias(name)
                for name in positions
            ),
            when(size("cells") > col("header_cells"), col("record")).alias("overlong"),
        )
    )
    bad_files = files.filter(~col("accepted")).select(
        "file_id",
        "file_name",
        concat(lit("missing columns: "), array_join("missing", ", ")).alias("reason"),
    )
    bad_records = records.filter(col("overlong").isNotNull()).select(
        "file_id",
        "file_name",
        lit("more cells than the header").alias("reason"),
        "record_no",
        col("overlong").alias("record"),
    )
    return IngestResult(
        rows=records.filter(col("overlong").isNull()).drop("overlong"),
        quarantine=bad_records.unionByName(bad_files, allowMissingColumns=True),
    )
