"""Input table schemas, and readers that standardize their column names.

Locations, directory entries and lookups are read from CSV, or from Parquet if the path ends in
``.parquet``. The other inputs are always Parquet.
"""

import re

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    col,
    isnotnull,
    lit,
    make_valid_utf8,
    regexp_extract,
    substr,
    xxhash64,
)

from placefill.errors import InputError
from placefill.functions import columns, postcodes
from placefill.functions.provinces import Provinces
from placefill.sources import formats
from placefill.sources.csv_files import decode_path, read_csv, read_csv_columns
from placefill.sources.filesystem import HadoopPath

LOCATIONS_SCHEMA = (
    "row_id bigint, postcode_laden string, loaded_at timestamp, weight_kg bigint, naam_stal string, "
    "straat_huisnummer string, plaats string, tel_nummer string, kvk_nummer string"
)
_BUSINESS_SCHEMA = "postcode string, naam_manege string, straat_en_huisnummer string, plaats string, telefoonnummer string"
DIRECTORY_SCHEMA = (
    f"entry_id bigint, file_name string, exported_at timestamp, {_BUSINESS_SCHEMA}"
)
LOOKUPS_SCHEMA = f"line_id bigint, looked_up_at timestamp, {_BUSINESS_SCHEMA}"
FETCHES_SCHEMA = (
    "fetch_id bigint, url string, fetched_at timestamp, http_status int, html string"
)
SEARCHES_SCHEMA = (
    "search_id bigint, search_text string, searched_at timestamp, html string"
)
RUNS_SCHEMA = "run_id bigint, root_url string, provinces string, max_places int, no_dataset_filter boolean"
INBOX_SCHEMA = "file_id bigint, file_name string, body string"
VERDICTS_SCHEMA = (
    "review_id bigint, entry_id bigint, line_id bigint, same_business boolean"
)
PROVINCES_SCHEMA = "spelling string, province string, priority int"

# The values of ``site`` in a table of compacted pages.
CRAWL_LOG, MEMBER_LOG = "crawl", "member"

_BUSINESS_COLUMN_MAPPING = {
    "naam_manege": "name",
    "straat_en_huisnummer": "street",
    "plaats": "town",
}


def read_locations(spark: SparkSession, path: str, numbered: bool = False) -> DataFrame:
    """Read locations with their source column names. ``numbered`` adds a ``row_id`` to CSV input that lacks one."""
    if _is_parquet_path(path):
        return spark.read.parquet(path)
    return read_csv(
        spark, path, formats.LOCATION_SEPARATOR, "row_id" if numbered else None
    )


def read_loads(spark: SparkSession, path: str, numbered: bool = False) -> DataFrame:
    """Read locations and apply :func:`standardize_loads`."""
    return standardize_loads(read_locations(spark, path, numbered))


def standardize_loads(locations: DataFrame, *passthrough_cols: str) -> DataFrame:
    """Map locations with any header to the standard schema. Only the postcode column is required.

    The output columns are ``row_id, loaded_at, weight_kg, pc6, postcode, name, street, town, phone, kvk_nummer``.
    ``passthrough_cols`` are appended unchanged and excluded from header keyword matching.
    """

    def cast_or_null(name: str, data_type: str) -> Column:
        return (
            (col(name) if name in locations.columns else lit(None))
            .try_cast(data_type)
            .alias(name)
        )

    def resolve_column(keyword: str) -> Column:
        name = columns.find(
            [name for name in locations.columns if name not in passthrough_cols],
            keyword,
        )
        return lit(None).cast("string") if name is None else columns.named(name)

    return locations.select(
        cast_or_null("row_id", "bigint"),
        cast_or_null("loaded_at", "timestamp"),
        cast_or_null("weight_kg", "bigint"),
        postcodes.pc6(find_postcode_column(locations)).alias("pc6"),
        *(
            resolve_column(keyword).alias(name)
            for name, keyword in formats.LOCATION_HEADER_KEYWORDS.items()
        ),
        resolve_column(formats.KVK_HEADER_KEYWORD).alias("kvk_nummer"),
        *passthrough_cols,
    )


def find_postcode_column(locations: DataFrame) -> Column:
    """Return the first column whose name contains 'postcode', or raise an error if there is none."""
    return columns.named(
        columns.require_column(
            locations.columns, formats.LOCATION_HEADER_KEYWORDS["postcode"]
        )
    )


def read_directory(spark: SparkSession, path: str) -> DataFrame:
    """Read directory entries as ``entry_id, file_name, postcode, name, street, town, contact, pc6``.

    ``path`` is either a folder of ``*_manege.csv`` province files (each a single file or a folder of part files)
    or a Parquet table, which also has ``exported_at``.
    """
    if _is_parquet_path(path):
        return read_exported_entries(spark, path)
    files = [
        entry.path
        for entry in HadoopPath(spark, path).entries(f"*{formats.DIRECTORY_SUFFIX}")
    ]
    if not files:
        raise InputError(f"No *{formats.DIRECTORY_SUFFIX} file in {path}")
    df = read_csv_columns(
        spark, files, formats.DIRECTORY_SEPARATOR, formats.DIRECTORY_HEADER, "entry_id"
    )
    file_name = regexp_extract(
        "file_path", rf".*/([^/]*{re.escape(formats.DIRECTORY_SUFFIX)})(?:/[^/]*)?\z", 1
    )
    return _with_pc6(
        df.withColumn("file_name", decode_path(file_name)).drop("file_path")
    )


def read_exported_entries(spark: SparkSession, path: str) -> DataFrame:
    """Read directory entries from Parquet, for jobs that need ``exported_at``."""
    entries = spark.read.schema(DIRECTORY_SCHEMA).parquet(path)
    return _with_pc6(
        entries.withColumnsRenamed(
            {**_BUSINESS_COLUMN_MAPPING, "telefoonnummer": "contact"}
        )
    )


def read_lookups(spark: SparkSession, path: str) -> DataFrame:
    """Read lookups as ``line_id, postcode, name, street, town, phone, pc6``, plus ``looked_up_at`` for Parquet."""
    if _is_parquet_path(path):
        return standardize_lookups(spark.read.schema(LOOKUPS_SCHEMA).parquet(path))
    df = read_csv_columns(
        spark, [path], formats.DIRECTORY_SEPARATOR, formats.DIRECTORY_HEADER, "line_id"
    )
    return _with_pc6(df.drop("file_path").withColumnRenamed("contact", "phone"))


def standardize_lookups(lookups: DataFrame) -> DataFrame:
    """Map raw lookup rows to the schema returned by :func:`read_lookups`."""
    return _with_pc6(
        lookups.withColumnsRenamed(
            {**_BUSINESS_COLUMN_MAPPING, "telefoonnummer": "phone"}
        )
    )


def read_inbox(spark: SparkSession, path: str) -> DataFrame:
    """Read delivered files, one per row, from a Parquet table or recursively from a folder.

    For a folder, ``file_id`` is a hash of the file's relative path, so it is stable across runs.
    """
    if _is_parquet_path(path):
        return spark.read.schema(INBOX_SCHEMA).parquet(path)
    files = (
        spark.read.format("binaryFile").option("recursiveFileLookup", True).load(path)
    )
    file_name = substr("path", lit(len(HadoopPath(spark, path).qualified()) + 2))
    return files.select(
        xxhash64(file_name).alias("file_id"),
        file_name.alias("file_name"),
        make_valid_utf8(col("content").cast("string")).alias("body"),
    )


def read_fetches(spark: SparkSession, path: str) -> DataFrame:
    """Read a fetch log, which has one row per attempt to fetch a URL and may contain duplicates."""
    return spark.read.schema(FETCHES_SCHEMA).parquet(path)


def read_pages(spark: SparkSession, path: str, site: str = CRAWL_LOG) -> DataFrame:
    """Read a raw fetch log, or one site's current pages from a table of compacted pages."""
    df = spark.read.parquet(path)
    if "http_status" in df.columns:
        return read_fetches(spark, path)
    return df.filter((col("site") == site) & isnotnull("html")).select(
        "url", "fetch_id", "fetched_at", "html"
    )


def read_searches(spark: SparkSession, path: str) -> DataFrame:
    """Read the stored result pages of postcode searches in the member directory."""
    return spark.read.schema(SEARCHES_SCHEMA).parquet(path)


def read_runs(spark: SparkSession, path: str) -> DataFrame:
    """Read the requested crawl runs and their options."""
    return spark.read.schema(RUNS_SCHEMA).parquet(path)


def read_verdicts(spark: SparkSession, path: str) -> DataFrame:
    """Read candidate pairs of a directory entry and a lookup result, with manual match labels where available."""
    return spark.read.schema(VERDICTS_SCHEMA).parquet(path)


def read_provinces(spark: SparkSession, path: str) -> Provinces:
    """Read province spellings from a table, or return the built-in Dutch ones if ``path`` is 'nl'."""
    if path == "nl":
        return Provinces.dutch()
    return Provinces.from_table(spark.read.schema(PROVINCES_SCHEMA).parquet(path))


def _with_pc6(df: DataFrame) -> DataFrame:
    return df.withColumn("pc6", postcodes.pc6(col("postcode")))


def _is_parquet_path(path: str) -> bool:
    return path.rstrip("/").endswith(".parquet")
