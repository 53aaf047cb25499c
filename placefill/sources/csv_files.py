"""Read CSV files with a header, with all columns as strings so that identifiers keep their leading zeros.

Spark's CSV reader maps fields by position, and reads a whole file in one task if quoted fields may contain line
breaks. Instead, each file split is read as text lines and materialized; headers, row numbers and fields are parsed
from those lines. The files are only rescanned if a line ends inside quotes, to assemble the multiline records.
"""

import posixpath
import re
from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    array_position,
    bool_or,
    coalesce,
    col,
    collect_list,
    concat,
    count_if,
    first,
    get,
    lag,
    last,
    left,
    length,
    lit,
    ltrim,
    max_by,
    monotonically_increasing_id,
    raise_error,
    regexp_replace,
    replace,
    size,
    sort_array,
    struct,
    url_decode,
    when,
    zeroifnull,
)

from placefill import settings
from placefill.errors import InputError
from placefill.functions import arrays, columns, csv_text, text
from placefill.operators.lookup import Lookup
from placefill.operators.ordered import with_running_aggregate
from placefill.sources.filesystem import HadoopPath, plain
from placefill.sources.scratch import materialize, materialize_measured


def read_csv(
    spark: SparkSession, path: str, separator: str, row_number_col: str | None = None
) -> DataFrame:
    """Read a CSV file, or a directory of part files with the same header, using the header as column names.

    Empty fields become null and short records are padded with nulls. A record with values beyond the
    header's last column fails the job, as its fields may be misaligned. Duplicate column names get a suffix.
    ``row_number_col`` names an appended column of 1-based row numbers, assigned across files in name order.
    If the files already have that column, its values are kept.
    """
    files = _CsvFileSet(spark, [path], separator)
    if () in files.headers:
        raise InputError(f"{path} has no header")
    if len(files.headers) > 1:
        raise InputError(
            f"The files in {path} have different headers: {sorted(files.headers)}"
        )
    [header] = files.headers
    added_cols = (
        [row_number_col] if row_number_col and row_number_col not in header else []
    )
    names = columns.make_names_unique(
        (header_name or "unnamed" for header_name in header), added_cols
    )
    cells = (files.cell(lit(index)).alias(name) for index, name in enumerate(names))
    df = files.records(numbered=bool(added_cols)).select(
        *cells, *(col("number").alias(name) for name in added_cols)
    )
    return (
        df.withColumn(row_number_col, col(row_number_col).cast("bigint"))
        if row_number_col
        else df
    )


def read_csv_columns(
    spark: SparkSession,
    paths: Sequence[str],
    separator: str,
    column_mapping: Mapping[str, str],
    row_number_col: str,
) -> DataFrame:
    """Like :func:`read_csv`, but allow column order to differ between files and include each row's ``file_path``.

    ``column_mapping`` maps output column names to header names. Raises ``InputError`` if a file lacks one of them.
    """
    files = _CsvFileSet(spark, paths, separator)
    for header, file in files.headers.items():
        for header_name in column_mapping.values():
            if header_name not in header:
                raise InputError(f"Column {header_name!r} is missing from {file}")
    cells = (
        files.cell(array_position("header", header_name) - 1).alias(name)
        for name, header_name in column_mapping.items()
    )
    return files.records(numbered=True).select(
        *cells, "file_path", col("number").alias(row_number_col)
    )


class _CsvFileSet:
    """Materialized records of a set of CSV files. ``headers`` maps each distinct header to the first file with it."""

    def __init__(self, spark: SparkSession, paths: Sequence[str], separator: str):
        for path in paths:
            if not HadoopPath(spark, path).exists():
                raise InputError(f"{path} does not exist")
        self._spark, self._separator = spark, separator
        scan = spark.read.text([_escape_glob(path) for path in paths], lineSep="\n")
        has_multiline = bool_or(csv_text.ends_inside_quotes(col("value"), separator))
        records, metrics = materialize_measured(
            _with_source_position(scan.filter(_has_content())), goes_on=has_multiline
        )
        if metrics["goes_on"]:
            records = materialize(
                _assemble_multiline_records(_with_source_position(scan), separator)
            )
        # This empty scan keeps the source files in inputFiles(), so that writers refuse to overwrite them.
        self._records = records.union(
            _with_source_position(scan.filter("_metadata.file_size < 0"))
        )

        first_cells = csv_text.cells(
            _strip_carriage_return(col("first.value")), separator
        )
        file_window = Window.partitionBy("file_path").orderBy("split")
        splits = (
            records.groupBy("file_path", "split")
            .agg(
                F.count("*").alias("size"),
                F.min(struct("serial", "value")).alias("first"),
            )
            .withColumn(
                "header_lines", (F.row_number().over(file_window) == 1).cast("int")
            )
            .select(
                "file_path",
                "split",
                (col("size") - col("header_lines")).alias("size"),
                (col("first.serial") + col("header_lines")).alias("first_serial"),
                first(first_cells).over(file_window).alias("header"),
            )
        )
        self._splits = Lookup.build(splits, "file_path", "split")
        self.headers = self._distinct_headers(paths)

    def records(self, numbered: bool) -> DataFrame:
        """Return ``file_path, header, cells, number``, where ``number`` is null unless ``numbered`` is set.

        Row numbers are computed from per-split offsets to avoid shuffling the records.
        """
        splits, row_number = self._splits, lit(None)
        if numbered:
            offsets = with_running_aggregate(
                splits.rows, [], ["file_path", "split"], "offset", F.sum, col("size")
            )
            splits = Lookup.build(offsets, "file_path", "split")
            row_number = zeroifnull("offset") + col("serial") - col("first_serial") + 1

        def validate_cell_count(cells: Column) -> Column:
            extra_values = array_join(
                F.slice(cells, size("header") + 1, size(cells)), ""
            )
            error_message = concat(
                lit("A record has more cells than the header in "), "file_path"
            )
            return when(extra_values != "", raise_error(error_message)).otherwise(cells)

        cells = arrays.bind(
            csv_text.cells(col("value"), self._separator), validate_cell_count
        )
        return (
            splits.attach(self._records, "inner")
            .filter("serial >= first_serial")
            .withColumn("value", _strip_carriage_return(col("value")))
            .select(
                "file_path", "header", cells.alias("cells"), row_number.alias("number")
            )
        )

    def cell(self, index: Column) -> Column:
        """Return the value at a zero-based index of the ``cells`` array."""
        raw_value = get("cells", index.cast("int"))
        return (
            csv_text.value(raw_value)
            if settings.null_tokens_enabled(self._spark)
            else text.empty_to_null(raw_value)
        )

    def _distinct_headers(self, paths: Sequence[str]) -> dict[tuple[str, ...], str]:
        """Map each distinct header to the first file with it. A path with no records has the header ``()``."""
        pending_paths = {
            plain(HadoopPath(self._spark, path).qualified()): path for path in paths
        }
        file = regexp_replace(decode_path(col("file_path")), "^([^/]*):///", "$1:/")
        input_path = when(file.isin(*pending_paths), file).otherwise(
            regexp_replace(file, "/[^/]*$", "")
        )
        headers = {}
        for _, header, first_file in sorted(
            self._splits.rows.groupBy(input_path, "header").agg(F.min(file)).collect()
        ):
            headers.setdefault(tuple(header), first_file)
            pending_paths.pop(
                (
                    first_file
                    if first_file in pending_paths
                    else posixpath.dirname(first_file)
                ),
                None,
            )
        return (
            {**headers, (): min(pending_paths.values())} if pending_paths else headers
        )


def decode_path(file_path: Column) -> Column:
    """Decode a ``file_path``, which Spark reports percent-encoded."""
    return url_decode(replace(file_path, lit("+"), lit("%2B")))


def _with_source_position(scan: DataFrame) -> DataFrame:
    """Select ``file_path, split, serial, value``, where ``serial`` is consecutive within a split."""
    serial = monotonically_increasing_id().alias("serial")
    return scan.select(
        "_metadata.file_path",
        col("_metadata.file_block_start").alias("split"),
        serial,
        "value",
    )


def _assemble_multiline_records(lines: DataFrame, separator: str) -> DataFrame:
    """Merge lines into complete records with new source positions, including records that span splits.

    Each line defines a transition of the quote state (1 inside quotes, 0 outside). The transitions are composed
    within each split and then across a file's splits, which gives the initial state of every split.
    """
    ends_in_quotes = (
        csv_text.ends_inside_quotes(concat(lit(prefix), "value"), separator)
        for prefix in ("", '"')
    )
    split_window = Window.partitionBy("file_path", "split").orderBy("serial")
    file_window = Window.partitionBy("file_path").orderBy("split")
    lines = _compose_quote_states(
        materialize(
            lines.withColumn("state", array(*ends_in_quotes).cast("array<int>"))
        ),
        split_window,
    )

    def exclusive_prefix_sum(count: Column, window: WindowSpec) -> Column:
        return F.sum(count).over(window) - count

    record_ends = array(
        *(F.sum(1 - col("state")[initial_state]) for initial_state in (0, 1))
    ).alias("ends")
    splits = lines.groupBy("file_path", "split").agg(
        max_by("state", "serial").alias("state"), record_ends
    )
    initial_states = (
        _compose_quote_states(splits, file_window)
        .withColumn("entry", lag(col("state")[0], default=0).over(file_window))
        .select(
            "file_path",
            "split",
            "entry",
            exclusive_prefix_sum(get("ends", "entry"), file_window).alias("ended"),
        )
    )
    sorted_lines = sort_array(collect_list(struct("split", "serial", "value")))
    return (
        Lookup.build(initial_states, "file_path", "split")
        .attach(lines, skewed=False)
        .withColumn(
            "record",
            col("ended")
            + exclusive_prefix_sum(1 - get("state", "entry"), split_window),
        )
        .groupBy("file_path", "record")
        .agg(array_join(sorted_lines["value"], "\n").alias("value"))
        .filter(_has_content())
        .orderBy("file_path", "record")
        .selectExpr(
            "file_path",
            "spark_partition_id() AS split",
            "monotonically_increasing_id() AS serial",
            "value",
        )
    )


def _compose_quote_states(df: DataFrame, window: WindowSpec) -> DataFrame:
    """Compose each ``state`` transition with all preceding ones. A transition keeps, flips or sets the state."""
    from_outside = col("state")[0]
    from_inside = col("state")[1]
    fixed_state = when(from_outside == from_inside, from_outside + col("flips"))
    end_states = (
        (coalesce("fixed", lit(initial_state)) + col("flips")) % 2
        for initial_state in (0, 1)
    )
    return (
        df.withColumn("flips", count_if(from_outside > from_inside).over(window))
        .withColumn("fixed", last(fixed_state, ignorenulls=True).over(window))
        .withColumn("state", array(*end_states).cast("array<int>"))
        .drop("flips", "fixed")
    )


def _has_content() -> Column:
    return ltrim("value", lit(" \r")) != ""


def _strip_carriage_return(record: Column) -> Column:
    return when(record.endswith("\r"), left(record, length(record) - 1)).otherwise(
        record
    )


def _escape_glob(path: str) -> str:
    """Escape the characters that Spark would interpret as a glob pattern."""
    return re.sub(r"[\\*?\[\]{}]", r"\\\g<0>", path)
