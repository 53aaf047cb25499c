"""Tests for reading and writing CSV files. All data is synthetic, including the malformed files."""

import codecs
import csv
import io
import random

import pytest
from pyspark.errors import SparkRuntimeException

from placefill import settings
from placefill.errors import InputError, OutputError
from placefill.session import configured
from placefill.sources import inputs, outputs
from placefill.sources.csv_files import read_csv
from tests.helpers import (
    DIRECTORY_HEADER,
    assert_rows_equal,
    read_csv_output,
    list_part_files,
    write_file,
)

HEADER = ",".join(DIRECTORY_HEADER)


def test_reads_values_as_strings_with_column_names_from_header(spark, tmp_path):
    body = '\N{BYTE ORDER MARK}"Nr.";Post`code;nr.;\r\n\r\n007; 1000 aa ;NA;"a;""b"""\r\n1.0\r\n'
    df = read_csv(spark, write_file(tmp_path / "week [1] 100%.csv", body), ";")
    assert df.columns == ["Nr.", "Post`code", "nr._2", "unnamed"]
    assert_rows_equal(
        df, [("007", " 1000 aa ", "NA", 'a;"b"'), ("1.0", None, None, None)]
    )


def test_parses_null_tokens_as_null_when_enabled(spark, tmp_path):
    with configured(spark, {settings.NULL_TOKENS_KEY: "true"}):
        df = read_csv(
            spark, write_file(tmp_path / "a.csv", 'a;b;c;d\nNA;"nan"; NA;n.v.t.\n'), ";"
        )
    assert_rows_equal(df, [(None, None, " NA", "n.v.t.")])


def test_quoted_newlines_do_not_split_records(spark, tmp_path):
    df = read_csv(
        spark,
        write_file(tmp_path / "a.csv", '"Naam\nstal";x\n"a\nb";5" pijp\nc;d\n'),
        ";",
        "row_id",
    )
    assert df.columns == ["Naam\nstal", "x", "row_id"]
    assert_rows_equal(df, [("a\nb", '5" pijp', 1), ("c", "d", 2)])


def test_splits_large_file_into_partitions_and_numbers_rows_in_order(spark, tmp_path):
    path = write_file(
        tmp_path / "a.csv",
        "nr;postcode\n" + "".join(f'{i};"1000AA"\n' for i in range(1, 5001)),
    )
    with configured(
        spark,
        {
            "spark.sql.files.maxPartitionBytes": "4096",
            "spark.sql.files.openCostInBytes": "0",
        },
    ):
        assert read_csv(spark, path, ";").rdd.getNumPartitions() > 10
        assert_rows_equal(
            read_csv(spark, path, ";", "row_id").drop("postcode"),
            [(str(i), i) for i in range(1, 5001)],
        )


def test_splits_large_multiline_csv_into_partitions(spark, tmp_path, as_if_large):
    rng, buffer = random.Random(0), io.StringIO()
    values = [
        "".join(rng.choices(["a", ";", '"', "\n", "\r\n"], k=rng.randrange(1, 9)))
        for _ in range(3000)
    ]
    records = [
        (first, second) for first, second in zip(values, ["plain\n" * 3000, *values])
    ]
    csv.writer(buffer, delimiter=";").writerows([("a", "b"), *records])
    with configured(
        spark,
        {
            "spark.sql.files.maxPartitionBytes": "4096",
            "spark.sql.files.openCostInBytes": "0",
        },
    ):
        df = read_csv(
            spark, write_file(tmp_path / "a.csv", buffer.getvalue()), ";", "row_id"
        )
        assert df.selectExpr("spark_partition_id()").distinct().count() > 3
        assert_rows_equal(
            df, [(*record, row_id) for row_id, record in enumerate(records, 1)]
        )


def test_preserves_existing_row_ids(spark, tmp_path):
    path = write_file(tmp_path / "a.csv", "row_id;postcode\n500;1000AA\n77;2000BB\n")
    assert_rows_equal(
        inputs.read_locations(spark, path, numbered=True),
        [(500, "1000AA"), (77, "2000BB")],
    )


def test_rejects_table_without_postcode_column(spark, tmp_path):
    spark.range(1).selectExpr("id AS row_id", "'1000AA' AS zip").write.parquet(
        str(tmp_path / "a.parquet")
    )
    with pytest.raises(InputError, match="postcode"):
        inputs.read_loads(spark, str(tmp_path / "a.parquet"))


@pytest.mark.parametrize("record", ["1;2;3", "1;2;;4", '"1\n";2;;4'])
def test_rejects_record_with_more_values_than_header_columns(spark, tmp_path, record):
    with pytest.raises(
        (InputError, SparkRuntimeException), match=r"more cells than the header.*a\.csv"
    ):
        read_csv(spark, write_file(tmp_path / "a.csv", f"a;b\n{record}\n"), ";").select(
            "a"
        ).collect()


def test_reads_directory_files_by_column_name_in_file_order(spark, tmp_path):
    write_file(
        tmp_path / "b_manege.csv", f"{HEADER}\n1000aa,B,Rokweg 1,Rokdam,01234567\n"
    )
    write_file(
        tmp_path / "a +ë_manege.csv",
        f"Extra,{','.join(DIRECTORY_HEADER[::-1])}\nx,1.0,Zilt,Pad 2,A,?\n",
    )
    write_file(tmp_path / "c_manege.csv" / "part-0.csv", f"{HEADER}\n")
    write_file(tmp_path / "c_manege.csv" / "part-1.csv", f"{HEADER}\n2000BB,C\n")
    write_file(tmp_path / "other.csv", "anything")
    entries_df = inputs.read_directory(spark, str(tmp_path))
    assert_rows_equal(
        entries_df.select(
            "entry_id", "file_name", "pc6", "name", "street", "town", "contact"
        ),
        [
            (1, "a +ë_manege.csv", None, "A", "Pad 2", "Zilt", "1.0"),
            (2, "b_manege.csv", "1000AA", "B", "Rokweg 1", "Rokdam", "01234567"),
            (3, "c_manege.csv", "2000BB", "C", None, None, None),
        ],
    )


@pytest.mark.parametrize(
    ("body", "column"), [(HEADER.replace("Plaats", "Stad"), "Plaats"), ("", "Postcode")]
)
def test_missing_directory_column_error_reports_column_and_file(
    spark, tmp_path, body, column
):
    write_file(tmp_path / "a_manege.csv", HEADER)
    write_file(tmp_path / "b_manege.csv", body)
    with pytest.raises(
        InputError, match=rf"'{column}' is missing from .*b_manege\.csv"
    ):
        inputs.read_directory(spark, str(tmp_path))


@pytest.mark.parametrize("folder", [".", "absent"])
def test_rejects_folder_without_directory_files(spark, tmp_path, folder):
    with pytest.raises(InputError, match="_manege.csv"):
        inputs.read_directory(spark, str(tmp_path / folder))


def test_missing_file_raises_input_error(spark, tmp_path):
    with pytest.raises(InputError, match="absent.csv"):
        inputs.read_locations(spark, str(tmp_path / "absent.csv"))


def test_writes_expected_bytes(spark, tmp_path):
    df = spark.createDataFrame(
        [(" a ", "", None, 'zeg "ë"', "1;2", "\\")],
        "a string, b string, c string, d string, e string, f string",
    )
    assert (
        outputs.write_csv(df.coalesce(1), str(tmp_path), ";", bom=True, line_end="\r\n")
        == 1
    )
    [part_file] = list_part_files(tmp_path)
    assert (
        part_file.read_bytes()
        == codecs.BOM_UTF8 + 'a;b;c;d;e;f\r\n a ;;;"zeg ""ë""";"1;2";\\\r\n'.encode()
    )


@pytest.mark.parametrize("line_end", ["\n", "\r\n"])
def test_round_trip_preserves_values(spark, tmp_path, line_end):
    values = [
        "007",
        " a ",
        "NA",
        '"',
        'a,"b',
        "#x",
        "twee\nregels",
        "twee\r\nregels",
        "\\",
        "\t",
        "\N{HORSE}",
        None,
    ]
    rows = [(value, str(i)) for i, value in enumerate(values)]
    outputs.write_csv(
        spark.createDataFrame(rows, "cell string, nr string"),
        str(tmp_path),
        bom=True,
        line_end=line_end,
    )
    assert_rows_equal(read_csv(spark, str(tmp_path), ","), rows)
    assert read_csv_output(tmp_path)[1] == [
        [value or "", row_id] for value, row_id in rows
    ]


def test_writes_bom_before_quoted_header_and_preserves_microseconds(spark, tmp_path):
    df = spark.range(4, numPartitions=2).selectExpr(
        "id AS `nr; volg`", "timestamp_micros(123456) AS at"
    )
    outputs.write_csv(df.filter("`nr; volg` = 3"), str(tmp_path), ";", bom=True)
    assert all(
        part_file.read_bytes().startswith(codecs.BOM_UTF8 + b'"nr; volg";at\n')
        for part_file in list_part_files(tmp_path)
    )
    assert read_csv_output(tmp_path, ";")[1] == [["3", "1970-01-01T00:00:00.123456Z"]]


def test_splits_directory_files_on_record_boundaries_and_writes_header_when_empty(
    spark, tmp_path
):
    column_exprs = (
        "string(id) AS postcode",
        "'a\nb' AS name",
        "'c\r\nd' AS street",
        "'' AS town",
        "'007' AS contact",
    )
    lines_df = spark.range(1, 26).selectExpr("1L AS id", "id AS line_no", *column_exprs)
    assert (
        outputs.write_directory_files(
            lines_df, spark.range(1, 3), str(tmp_path), "\r\n", lines_per_part=2
        )
        == 25
    )
    assert len(list_part_files(tmp_path / "id=1")) == 13
    assert read_csv_output(tmp_path / "id=1")[1] == [
        [str(i), "a\nb", "c\r\nd", "", "007"] for i in range(1, 26)
    ]
    assert read_csv_output(tmp_path / "id=2") == (DIRECTORY_HEADER, [])


def test_overwrites_previous_output(spark, tmp_path):
    outputs.write_csv(spark.range(100), str(tmp_path))
    outputs.write_csv(spark.range(0), str(tmp_path))
    assert read_csv_output(tmp_path) == (["id"], [])


@pytest.mark.parametrize("target", [".", "notes.txt"])
def test_does_not_overwrite_unrelated_files(spark, tmp_path, target):
    write_file(tmp_path / "notes.txt", "keep")
    with pytest.raises(OutputError, match="notes.txt"):
        outputs.write_csv(spark.range(1), str(tmp_path / target))
    assert (tmp_path / "notes.txt").read_text() == "keep"


def test_does_not_overwrite_input_or_table_in_another_format(spark, tmp_path):
    csv_path = str(tmp_path / "week 1")
    parquet_path = str(tmp_path / "table")
    outputs.write_csv(spark.range(3), csv_path)
    outputs.write_table(spark.range(3), parquet_path)
    with pytest.raises(OutputError, match="reads from it"):
        outputs.write_csv(read_csv(spark, csv_path, ","), csv_path)
    with pytest.raises(OutputError, match="not part of an earlier output"):
        outputs.write_csv(spark.range(1), parquet_path)
    assert (
        read_csv(spark, csv_path, ",").count()
        == spark.read.parquet(parquet_path).count()
        == 3
    )
