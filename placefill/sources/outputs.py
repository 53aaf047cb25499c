"""Write results as directories of CSV or Parquet part files, overwriting the same job's previous output."""

import csv
import io
import re
from collections.abc import Iterable, Sequence
from typing import Any
from urllib.parse import unquote

from pyspark.ml import PipelineModel
from pyspark.sql import Column, DataFrame, DataFrameWriter, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    concat_ws,
    count,
    date_format,
    lit,
    monotonically_increasing_id,
    when,
)
from pyspark.sql.types import TimestampType

from placefill import settings
from placefill.errors import OutputError
from placefill.functions import columns, csv_text
from placefill.sources import formats
from placefill.sources.filesystem import HadoopPath
from placefill.sources.scratch import materialize_measured

LINES_PER_PART = 1_000_000

_CSV_EXTENSIONS = "(csv|txt)"
_IDS_PER_TASK = 1 << 33
_TIME_FORMAT = "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX"
_BYTE_ORDER_MARK = "\N{ZERO WIDTH NO-BREAK SPACE}"
_SPARK_METADATA_PATTERN = r"\.?(_SUCCESS|_temporary|_started|_committed|spark-staging)"
_MLLIB_OUTPUT_PATTERN = "(metadata|stages)$"


def write_csv(
    rows: DataFrame,
    path: str,
    separator: str = ",",
    *,
    bom: bool = False,
    line_end: str = "\n",
) -> int:
    """Write RFC 4180 CSV in UTF-8 and return the row count.

    Each part file is a standalone CSV with a header and, if ``bom`` is set, the byte order mark that
    spreadsheets need. Cell text is preserved exactly, timestamps keep microsecond precision, and both null and ''
    become an empty cell. Uses the text writer because Spark's CSV writer alters line breaks inside cells.
    """
    header = (
        (_BYTE_ORDER_MARK if bom else "")
        + _format_csv_header(rows.columns, separator)
        + line_end
    )
    is_first_in_partition = monotonically_increasing_id() % _IDS_PER_TASK == 0
    line_col = concat_ws(
        "",
        when(is_first_in_partition, header),
        _format_csv_record(rows, rows.columns, separator),
    )
    observation = Observation()
    text_df = rows.observe(observation, count("*").alias("rows")).select(
        line_col.alias("value")
    )
    _build_overwrite_writer(text_df, path, _CSV_EXTENSIONS).option(
        "maxRecordsPerFile", 0
    ).text(path, lineSep=line_end)
    # Spark writes a file for the first partition even when it is empty, so add the missing header.
    for part_file in HadoopPath(rows.sparkSession, path).entries("part-00000-*"):
        if part_file.size == 0:
            HadoopPath(rows.sparkSession, part_file.path).write_text(header)
    return observation.get["rows"]


def write_directory_csv(rows: DataFrame, path: str, **options: str | bool) -> int:
    """Write ``postcode, name, street, town, contact`` as CSV with the directory file header."""
    aliased_cols = (
        col(name).alias(header_name)
        for name, header_name in formats.DIRECTORY_HEADER.items()
    )
    return write_csv(
        rows.select(*aliased_cols), path, formats.DIRECTORY_SEPARATOR, **options
    )


def write_directory_files(
    lines: DataFrame,
    files: DataFrame,
    path: str,
    line_end: str,
    lines_per_part: int = LINES_PER_PART,
) -> int:
    """Write one directory file, as a partition folder, per value in ``files`` and return the record count.

    ``files`` holds only the partition column. ``lines`` must have that column and a consecutive ``line_no``
    starting at 1. A file with no records contains only the header.
    """
    [partition_col] = files.columns
    header = _format_csv_header(
        formats.DIRECTORY_HEADER.values(), formats.DIRECTORY_SEPARATOR
    )
    record_col = _format_csv_record(
        lines, formats.DIRECTORY_HEADER, formats.DIRECTORY_SEPARATOR
    ).alias("record")
    empty_files_df = files.join(
        lines.filter("line_no = 1").select(partition_col), partition_col, "left_anti"
    ).withColumn("line_no", lit(1))
    records_df, metrics = materialize_measured(
        lines.select(partition_col, "line_no", record_col).unionByName(
            empty_files_df, allowMissingColumns=True
        ),
        lines=count("record"),
    )
    part_index = F.expr(f"(line_no - 1) div {lines_per_part}")
    is_first_in_part = (col("line_no") - 1) % lines_per_part == 0
    text_df = (
        records_df.repartitionByRange(
            settings.get_shuffle_partitions(lines.sparkSession),
            partition_col,
            part_index,
        )
        .sortWithinPartitions(partition_col, "line_no")
        .select(
            partition_col,
            concat_ws(line_end, when(is_first_in_part, header), "record").alias(
                "value"
            ),
        )
    )
    writer = _build_overwrite_writer(text_df, path, _CSV_EXTENSIONS, [partition_col])
    writer.option("maxRecordsPerFile", lines_per_part).text(path, lineSep=line_end)
    return metrics["lines"]


def write_table(
    rows: DataFrame, path: str, **metrics: Column
) -> tuple[DataFrame, dict[str, Any]]:
    """Write a Parquet table and return a DataFrame over it plus the observed metrics (default: a ``rows`` count)."""
    observation = Observation()
    metric_cols = (
        expr.alias(name) for name, expr in (metrics or {"rows": count("*")}).items()
    )
    _build_overwrite_writer(
        rows.observe(observation, *metric_cols), path, "parquet"
    ).parquet(path)
    return rows.sparkSession.read.schema(rows.schema).parquet(path), observation.get


def write_model(spark: SparkSession, model: PipelineModel, path: str) -> None:
    """Save a fitted MLlib pipeline."""
    _check_safe_to_overwrite(HadoopPath(spark, path), _MLLIB_OUTPUT_PATTERN)
    model.write().overwrite().save(path)


def _format_csv_header(column_names: Iterable[str], separator: str) -> str:
    buffer = io.StringIO()
    csv.writer(buffer, delimiter=separator).writerow(column_names)
    return buffer.getvalue().removesuffix("\r\n")


def _format_csv_record(
    rows: DataFrame, column_names: Iterable[str], separator: str
) -> Column:
    def format_cell(name: str) -> Column:
        value = columns.named(name)
        data_type = rows.schema[name].dataType
        if isinstance(data_type, TimestampType):
            return date_format(value, _TIME_FORMAT)
        return csv_text.quote_cell(value.cast("string"), separator)

    cells = [format_cell(name) for name in column_names]
    if len(cells) == 1:
        # Quote an empty single-column record, because CSV readers skip blank lines.
        return when(cells[0] != "", cells[0]).otherwise('""')
    return concat_ws(separator, *(coalesce(cell, lit("")) for cell in cells))


def _build_overwrite_writer(
    rows: DataFrame, path: str, extension: str, partition_cols: Sequence[str] = ()
) -> DataFrameWriter:
    allowed_patterns = [
        _SPARK_METADATA_PATTERN,
        rf"\.?part-.*\.{extension}",
        *(f"{name}=" for name in partition_cols),
    ]
    target = HadoopPath(rows.sparkSession, path)
    if target.exists():
        _check_safe_to_overwrite(target, "|".join(allowed_patterns))
        # Spark clears the output directory before reading, which would delete any input files inside it.
        if any(target.holds(unquote(input_file)) for input_file in rows.inputFiles()):
            raise OutputError(f"Not replacing {path}: the job reads from it")
    return (
        rows.write.mode("overwrite")
        .option("partitionOverwriteMode", "static")
        .partitionBy(*partition_cols)
    )


def _check_safe_to_overwrite(target: HadoopPath, allowed_pattern: str) -> None:
    """Raise ``OutputError`` if ``target`` holds anything but previous output, so a mistyped path cannot lose data."""
    for entry in target.entries():
        if not re.match(allowed_pattern, entry.name):
            raise OutputError(
                f"Not replacing {target.path}: {entry.name} is not part of an earlier output"
            )
