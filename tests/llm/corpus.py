"""Small test corpora with edge cases. All texts are synthetic."""

import random
import re
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

SCHEMAS = {
    "documents": {
        "doc_id": "int64",
        "text": "string",
        "lang": "string",
        "source": "string",
        "n_chars": "int64",
    },
    "pages": {"page_id": "int64", "url": "string", "html": "string"},
    "labels": {"doc_id": "int64", "toxic": "int32"},
}

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\n\x0b\x0c\r",
    "one",
    "Two Words",
    "ÉÈ İstanbul ΣΑΣ straße \N{KELVIN SIGN} no\N{NO-BREAK SPACE}break \x1c \x85 nul\x00byte",
    "\N{HORSE} 漢字 e\N{COMBINING ACUTE ACCENT} \N{LINE SEPARATOR} \N{IDEOGRAPHIC SPACE} x  y   z 's 'll ",
    "a b c d e\na b c d e\n \n \n\r\na b c d e\r\n#*$%&|<> a b c d e",
    "again " * 50,
    "x" * 30_000,
]

# Names that collide with the operators' internal columns, plus some that require quoting.
CONFLICTING_COLUMNS = [
    "row",
    "added",
    "fields",
    "key",
    "count",
    "position",
    "document",
    "text_id",
    "row_no",
    "a.b",
    "c`d",
]


def words(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def prose(seed: int, length: int = 80) -> str:
    rng = random.Random(seed)
    syllables = "ba de ki lo mu ran sen tor vil we an ot".split()
    return " ".join(
        "".join(rng.choices(syllables, k=rng.randint(1, 3))) for _ in range(length)
    )


def documents(spark: SparkSession, texts: list[str | None]) -> DataFrame:
    """Create a ``doc_id, text`` DataFrame with sequential IDs starting at 0."""
    return frame(
        spark,
        doc_id=pa.array(range(len(texts)), pa.int64()),
        text=pa.array(texts, pa.string()),
    )


def frame(spark: SparkSession, **columns: list | pa.Array) -> DataFrame:
    return spark.createDataFrame(pa.table(columns))


def with_conflicting_columns(df: DataFrame, *extra_columns: str) -> DataFrame:
    return df.select(
        "*",
        *(lit("mine").alias(name) for name in (*CONFLICTING_COLUMNS, *extra_columns)),
    )


def assert_conflicting_columns_preserved(df: DataFrame) -> None:
    assert {row[name] for row in df.collect() for name in CONFLICTING_COLUMNS} == {
        "mine"
    }
    assert len({name.lower() for name in df.columns}) == len(df.columns)


def write(folder: Path, **tables: list[tuple]) -> str:
    """Write the tables to ``folder`` as Parquet and return its path. Unspecified tables are written empty."""
    for name, column_types in SCHEMAS.items():
        schema = pa.schema(
            {column: pa.type_for_alias(dtype) for column, dtype in column_types.items()}
        )
        records = [
            dict(zip(column_types, row, strict=True)) for row in tables.get(name, [])
        ]
        pq.write_table(
            pa.Table.from_pylist(records, schema), folder / f"{name}.parquet"
        )
    return str(folder)


def write_texts(folder: Path, texts: list[str | None]) -> str:
    return write(
        folder,
        documents=[
            (doc_id, text, None, None, None) for doc_id, text in enumerate(texts)
        ],
    )
