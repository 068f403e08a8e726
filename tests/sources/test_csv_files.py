"""Test CSV reading and writing with synthetic exports, some of them deliberately malformed."""

import csv
import io
import random
from datetime import date

import pytest
from pyspark.sql import functions as F

from tests.awkward import EDGE_CASE_STRINGS
from tests.helpers import to_multiset, create_df, collect_tuples
from wardhouse.sources.csv_files import read_csv, write_csv
from wardhouse.sources.csv_records import CsvRecords
from wardhouse.sources.exports import IS_REJECTED, read_exports
from wardhouse.sources.scratch import ScratchFolder

HEADER = "department_id,department_name,floor,building,head_doctor_id,created_at\n"


def read_departments(spark, export_dir):
    return read_exports(spark, str(export_dir), ["departments"])["departments"]


def test_csv_round_trip_preserves_values(spark, tmp_path):
    rows = [
        (text, date(21, 1, 5), 0.1 + 0.2)
        for text in (*EDGE_CASE_STRINGS, "long note, " * 20_000)
    ] + [(None, None, None)]
    df = create_df(spark, "text string, day date, amount double", rows)
    write_csv(df, str(tmp_path / "out"))
    assert to_multiset(
        read_csv(spark, [str(tmp_path / "out")], df.schema)
    ) == to_multiset(rows)


def test_malformed_rows_keep_their_valid_fields(spark, tmp_path):
    lines = ['1," Eye, ""Day"" ",B1,"",D1,x', "2,Short", "3,Long,4,A\\,D3,y,surplus"]
    (tmp_path / "departments.csv").write_text(HEADER + "\r\n".join(lines))
    assert collect_tuples(read_departments(spark, tmp_path).drop(IS_REJECTED)) == [
        ("1", ' Eye, "Day" ', None, None, "D1", "x"),
        ("2", "Short", None, None, None, None),
        ("3", "Long", 4, "A\\", "D3", "y"),
    ]


def test_rejects_export_with_swapped_columns(spark, tmp_path):
    (tmp_path / "departments.csv").write_text(
        HEADER.replace("floor,building", "building,floor") + "1,Eye,A,2,D1,x"
    )
    with pytest.raises(ValueError, match="header does not conform"):
        read_departments(spark, tmp_path)


@pytest.mark.parametrize("line_end", ["\n", "\r\n"])
def test_multiline_csv_is_split_across_partitions(spark, tmp_path, configure, line_end):
    configure(
        {
            "spark.sql.files.maxPartitionBytes": "1500",
            "spark.sql.files.openCostInBytes": "1",
        }
    )
    rng = random.Random(0)
    fragments = ["\n", "\n", "\r\n", '"', ",", "a", "1,2,3,4,5,6"]

    def generate_text():
        return "".join(rng.choices(fragments, k=rng.choice([0, 0, 1, 1, 2, 5]))) or None

    records = [
        (
            generate_text(),
            generate_text(),
            i,
            generate_text(),
            generate_text(),
            generate_text(),
        )
        for i in range(500)
    ]
    records[200:300] = [("\n", None, i, None, None, None) for i in range(100)]
    records.insert(50, ("long", "1,2,3,4,5,6\n" * 400, 0, None, None, None))
    buffer = io.StringIO()
    csv.writer(buffer, lineterminator=line_end).writerows(
        [HEADER.strip().split(","), *records]
    )
    (tmp_path / "departments.csv").write_bytes(buffer.getvalue().encode())

    df = read_departments(spark, tmp_path)
    assert to_multiset(df) == to_multiset((*record, False) for record in records)
    assert df.select(F.spark_partition_id()).distinct().count() > 5


def test_unclosed_quote_rejects_only_the_malformed_record(spark, tmp_path, configure):
    configure(
        {
            "spark.sql.files.maxPartitionBytes": "4000",
            "spark.sql.files.openCostInBytes": "1",
        }
    )
    names = dict.fromkeys(range(1000), "Eye")
    names |= {1: '"Eye', 400: '"Two\nlines"', 500: '"Eye', 600: '"A, B"', 990: '"Eye'}
    (tmp_path / "departments.csv").write_text(
        HEADER + "".join(f"{n},{names[n]},1,A,D1,x\n" for n in names)
    )

    expected = [
        (None, None, True) if name == '"Eye' else (str(n), name.strip('"'), False)
        for n, name in names.items()
    ]
    df = read_departments(spark, tmp_path)
    assert to_multiset(
        df.select("department_id", "department_name", IS_REJECTED)
    ) == to_multiset(expected)


def test_preserves_records_between_unclosed_and_stray_quotes(spark, tmp_path):
    (tmp_path / "a.csv").write_text(
        'id,note,size\n1,"open,2\n2,fine,3\n3,inches,5"\n4,fine,6\n'
    )
    with ScratchFolder(spark, "test") as scratch:
        records = CsvRecords(
            scratch, str(tmp_path), {"parts": [str(tmp_path / "a.csv")]}
        )
        assert collect_tuples(records.files()) == [
            ("a.csv", "parts", ["id", "note", "size"], 4)
        ]
        assert to_multiset(
            records.of(["parts"]).select("line_no", "line_text")
        ) == to_multiset(
            enumerate(['1,"open,2', "2,fine,3", '3,inches,5"', "4,fine,6"], start=2)
        )
