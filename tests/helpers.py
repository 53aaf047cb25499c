"""Test helpers for comparing results and inspecting output files."""

import csv
from collections import Counter
from collections.abc import Iterable, Iterator
from contextlib import contextmanager
from datetime import datetime
from pathlib import Path
from unittest.mock import patch

import duckdb
import pyarrow.parquet as pq
from pyspark.sql import DataFrame

from placefill import settings
from placefill.sources.filesystem import HadoopPath

DIRECTORY_HEADER = [
    "Postcode",
    "Naam manege",
    "Straat en huisnummer",
    "Plaats",
    "Telefoonnummer (indien beschikbaar)",
]

# Force small inputs through the large-data code paths, in a time zone that exposes any reliance on UTC.
LARGE_DATA_CONF = {
    settings.BROADCAST_LIMIT_KEY: "-1",
    "spark.sql.adaptive.coalescePartitions.enabled": "false",
    "spark.sql.session.timeZone": "Asia/Kathmandu",
}


@contextmanager
def stop_at_commit(table: str, version: int) -> Iterator[None]:
    """Inject a failure after a table version's data is written but before it is committed."""
    original_publish = HadoopPath.publish_text

    def publish_or_fail(location: HadoopPath, content: str) -> None:
        if location.path.endswith(f"/{table}/commits/{version:010d}.json"):
            raise OSError("stopped for the test")
        original_publish(location, content)

    with patch.object(HadoopPath, "publish_text", publish_or_fail):
        yield


def read_table_rows(folder: str, table: str) -> list[dict]:
    return pq.read_table(f"{folder}/{table}.parquet").to_pylist()


def connect_duckdb(folder: str) -> duckdb.DuckDBPyConnection:
    connection = duckdb.connect()
    for table in Path(folder).glob("*.parquet"):
        connection.sql(f"CREATE VIEW {table.stem} AS SELECT * FROM '{table}'")
    return connection


def assert_rows_equal(actual: DataFrame, expected: Iterable[tuple]) -> None:
    """Assert that the rows match, including duplicate counts, ignoring order."""
    actual_counts, expected_counts = (
        Counter(tuple(map(_normalize_value, row)) for row in rows)
        for rows in (actual.collect(), expected)
    )
    unexpected, missing = (
        sorted(diff.elements(), key=repr)
        for diff in (actual_counts - expected_counts, expected_counts - actual_counts)
    )
    assert (
        not unexpected and not missing
    ), f"{len(unexpected)} unexpected, such as {unexpected[:3]}\n{len(missing)} missing, such as {missing[:3]}"


def write_file(path: Path, content: str) -> str:
    path.parent.mkdir(parents=True, exist_ok=True)
    path.write_bytes(content.encode())
    return str(path)


def list_part_files(folder: Path | str) -> list[Path]:
    return sorted(Path(folder).glob("part-*"))


def read_csv_output(
    folder: Path | str, separator: str = ","
) -> tuple[list[str], list[list[str]]]:
    """Return the shared header and the records of all CSV part files, in order."""
    headers, records = [], []
    for part_file in list_part_files(folder):
        with part_file.open(encoding="utf-8-sig", newline="") as file:
            header, *rows = csv.reader(file, delimiter=separator)
        headers.append(header)
        records += rows
    assert headers and all(header == headers[0] for header in headers)
    return headers[0], records


def physical_plan(df: DataFrame) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def _normalize_value(value):
    if isinstance(value, datetime):
        return value.timestamp()
    if isinstance(value, float):
        return f"{value:.12f}"
    if isinstance(value, list):
        return tuple(value)
    return value
