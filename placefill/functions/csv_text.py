"""Parse CSV content stored in a column, where each row may hold a file with a different header.

The dialect is RFC 4180 with LF or CRLF line endings. A leading byte order mark and empty lines are dropped.
A quote is special only at the start of a cell, and an unclosed quote extends to the end of the text. All
patterns use possessive quantifiers, so they run in linear time and constant stack space for any cell length.
"""

from pyspark.sql import Column
from pyspark.sql.functions import (
    array_remove,
    concat,
    lit,
    regexp_extract,
    regexp_extract_all,
    regexp_replace,
    replace,
    split,
    transform,
    when,
)

# Strings that spreadsheets and DataFrame libraries write for missing values.
NULL_TOKENS = (
    "",
    "NA",
    "N/A",
    "n/a",
    "#N/A",
    "#N/A N/A",
    "#NA",
    "<NA>",
    "NULL",
    "null",
    "None",
    "NaN",
    "nan",
    "-NaN",
    "-nan",
    "1.#IND",
    "-1.#IND",
    "1.#QNAN",
    "-1.#QNAN",
)

_QUOTED_CONTENT = r'(?:[^"]++|"")*+'


def strip_bom(content: Column | str) -> Column:
    """Remove a leading byte order mark."""
    return regexp_replace(content, r"\A\ufeff", "")


def records(content: Column | str, separator: str) -> Column:
    """Split CSV content into raw records, including the header."""
    pattern = rf"({_record_pattern(separator)})(?:\r?\n|\z)"
    return array_remove(regexp_extract_all(strip_bom(content), lit(pattern), 1), "")


def first_record(content: Column | str, separator: str) -> Column:
    """Return the first raw record, or '' if there is none."""
    return regexp_extract(
        content, rf"\A\ufeff?+(?:\r?\n)*+({_record_pattern(separator)})", 1
    )


def cells(record: Column, separator: str) -> Column:
    """Split a record into unquoted cells without trimming whitespace."""
    raw_cells = regexp_extract_all(
        concat(lit(separator), record),
        lit(rf"\{separator}({_cell_pattern(separator)})"),
        1,
    )
    return when(record.contains('"'), transform(raw_cells, _unquote_cell)).otherwise(
        split(record, rf"\{separator}")
    )


def ends_inside_quotes(line: Column, separator: str) -> Column:
    """Check whether the first line of a record ends inside a quoted cell."""
    return line.contains('"') & line.rlike(
        rf'\A\ufeff?+(?:{_cell_pattern(separator)}\{separator})*+"{_QUOTED_CONTENT}\z'
    )


def quote_cell(cell: Column, separator: str) -> Column:
    """Quote and escape a cell if it contains the separator, a quote or a line break."""
    needs_quotes = (
        cell.contains(separator)
        | cell.contains('"')
        | cell.contains("\n")
        | cell.contains("\r")
    )
    quoted_cell = concat(lit('"'), replace(cell, lit('"'), lit('""')), lit('"'))
    return when(needs_quotes, quoted_cell).otherwise(cell)


def value(cell: Column) -> Column:
    """Return the cell value, or null if it is one of ``NULL_TOKENS``."""
    return when(~cell.isin(*NULL_TOKENS), cell)


def _cell_pattern(separator: str) -> str:
    return rf'(?:"{_QUOTED_CONTENT}"?+)?+(?:[^\{separator}\r\n]++|\r(?!\n))*+'


def _record_pattern(separator: str) -> str:
    return rf"{_cell_pattern(separator)}(?:\{separator}{_cell_pattern(separator)})*+"


def _unquote_cell(cell: Column) -> Column:
    pattern = rf'(?s)\A"({_QUOTED_CONTENT})"?(.*)'
    unescaped = replace(regexp_extract(cell, pattern, 1), lit('""'), lit('"'))
    return when(
        cell.startswith('"'), concat(unescaped, regexp_extract(cell, pattern, 2))
    ).otherwise(cell)
