import csv
from datetime import date

import pytest
from pyspark.sql import Observation

from tests.exports import RUN_DATE, write_exports
from tests.helpers import to_multiset, get_final_plan, collect_tuples
from wardhouse.plans import jobs
from wardhouse.plans.ingest import clean_records, ingest_table
from wardhouse.sources.exports import read_exports
from wardhouse.sources.schemas import SOURCE_COLUMNS
from wardhouse.sources.tables import read_table


@pytest.fixture
def exports(tmp_path):
    return write_exports(tmp_path / "exports")


def test_patient_ingest_keeps_earliest_record_and_derives_age(spark, exports, tmp_path):
    cleaned_df = ingest_table(
        spark, exports, str(tmp_path), "patients", RUN_DATE
    ).cleaned
    assert to_multiset(
        cleaned_df.select(
            "first_name", "city", "gender", "effective_date", "age", "age_group"
        )
    ) == to_multiset(
        [
            ("ada", "Lowick", "F", date(2021, 1, 1), 18, "Young Adult"),
            ("bo", "Lowick", "U", date(2021, 2, 1), None, "Elderly"),
        ]
    )
    metadata_df = cleaned_df.select(
        "_source_file", "_ingestion_date", "_ingest_ver"
    ).distinct()
    assert collect_tuples(metadata_df) == [("patients.csv", RUN_DATE, "1.0.0")]


def test_visits_are_deduplicated_before_trimming(spark, exports, tmp_path):
    cleaned_df = ingest_table(
        spark, exports, str(tmp_path), "appointments", RUN_DATE
    ).cleaned
    columns = [
        "visit_id",
        "diagnosis_desc",
        "duration_minutes",
        "visit_quarter",
        "is_completed",
    ]
    assert to_multiset(cleaned_df.select(columns)) == to_multiset(
        [
            ("V1", 'Dry Eye, "mild"', 30, "Q2", 1),
            ("V2", "Iritis", None, None, 0),
            ("V2", "Iritis", 15, "Q4", 0),
        ]
    )


def test_lab_ingest_preserves_multiline_values_and_rejects_unclosed_quotes(
    spark, exports, tmp_path, caplog
):
    result = ingest_table(spark, exports, str(tmp_path), "lab_results", RUN_DATE)
    assert to_multiset(
        result.cleaned.select("lab_id", "test_date", "result_value", "is_abnormal_flag")
    ) == to_multiset(
        [("L1", date(2023, 4, 5), "dry,\nsee note", 1), ("L3", None, "25", 0)]
    )
    assert result.report.first().rejected_rows == 1
    assert "1 badly quoted records of the lab_results export" in caplog.text


def test_billing_ingest_breaks_ties_numerically_and_nulls_negative_totals(
    spark, exports, tmp_path
):
    cleaned_df = ingest_table(
        spark, exports, str(tmp_path), "billing", RUN_DATE
    ).cleaned
    assert to_multiset(
        cleaned_df.select("billing_id", "total_amount", "is_paid", "collection_risk")
    ) == to_multiset([("B1", 9.0, 0, "HIGH"), ("B2", None, 1, "LOW")])


def test_saved_quality_report_profiles_rows_before_cleaning(spark, exports, tmp_path):
    ingest_table(spark, exports, str(tmp_path), "patients", RUN_DATE)
    assert read_table(spark, str(tmp_path), "quality_patients").first().asDict() == {
        "table_name": "patients",
        "total_rows": 4,
        "null_keys": 1,
        "duplicate_ids": 1,
        "null_counts": {"patient_id": 1, "expiry_date": 4, "created_at": 2},
        "rejected_rows": 0,
    }


def test_header_only_export_is_reported_as_empty(spark, tmp_path):
    (tmp_path / "doctors.csv").write_text(",".join(SOURCE_COLUMNS["doctors"]))
    result = ingest_table(
        spark, str(tmp_path), str(tmp_path / "output"), "doctors", RUN_DATE
    )
    assert result.cleaned.isEmpty()
    assert tuple(result.report.first()) == ("doctors", 0, 0, 0, {}, 0)


def test_large_export_is_prefiltered_before_parsing(spark, exports, configure):
    configure({"spark.sql.autoBroadcastJoinThreshold": "1"})
    unparsed_df = read_exports(spark, exports, ["billing"], parsed=False)["billing"]
    plan = get_final_plan(
        clean_records(unparsed_df, "billing", RUN_DATE, Observation())
    )
    prefilter_subplans = [
        fragment.partition("FileScan text")[0]
        for fragment in plan.split("BroadcastHashJoin [_word")[1:]
    ]
    assert "split(" in plan and len(prefilter_subplans) == 2
    assert not any("split(" in subplan for subplan in prefilter_subplans)


@pytest.mark.parametrize("broadcast_limit", ["10m", "1", "-1"])
def test_keys_are_deduplicated_regardless_of_quoting_or_invalid_encoding(
    spark, tmp_path, configure, broadcast_limit
):
    configure({"spark.sql.autoBroadcastJoinThreshold": broadcast_limit})
    # Synthetic records, some deliberately corrupted with malformed quotes or invalid UTF-8 bytes.
    lines = [
        *[b"E1,b", b'"E1",a', b'E1,"bad"quote'],
        *[b'E"2,b', b'"E""2",a'],
        *[b'"E,3",b', b'"E,3",a', b'"E,4",a'],
        *[b'"E\n5",b,,,,', b'"E\n5",a,,,,'],
        *[b"E6\r", b"E6,b", b'E"6,a'],
        *[b"E\xe47,b", b'E\xf67,"a"', b"E\xed\xa0\x808,b", b'E\xed\xa0\x808,"a"'],
        *[b",no key", b'"",no key', b"", b"  ", b'"E9"x,a'],
    ]
    (tmp_path / "departments.csv").write_bytes(
        b"\n".join([",".join(SOURCE_COLUMNS["departments"]).encode(), *lines])
    )
    result = ingest_table(
        spark, str(tmp_path), str(tmp_path / "output"), "departments", RUN_DATE
    )

    keys = ["E1", 'E"2', "E,3", "E,4", "E\n5", 'E"6', "E\ufffd7", "E\ufffd8"]
    deduplicated_df = result.cleaned.select("department_id", "department_name")
    assert to_multiset(deduplicated_df) == to_multiset(
        [*((key, "a") for key in keys), ("E6", None)]
    )
    assert collect_tuples(result.report.drop("null_counts")) == [
        ("departments", 18, 2, 8, 2)
    ]


def test_rerun_overwrites_outputs_and_returns_same_report(spark, exports, tmp_path):
    expected = [
        ("patients", 4, 1, 1, 2, 0),
        ("doctors", 1, 0, 0, 1, 0),
        ("departments", 1, 0, 0, 1, 0),
        ("appointments", 4, 0, 1, 3, 1),
        ("lab_results", 3, 0, 1, 2, 0),
        ("billing", 3, 0, 1, 2, 0),
    ]
    for _ in range(2):
        assert to_multiset(
            jobs.ingest_exports(spark, exports, str(tmp_path), RUN_DATE)
        ) == to_multiset(expected)


def test_export_writes_csv_files_with_headers_within_row_limit(
    spark, exports, tmp_path
):
    report_df = jobs.export_cleaned(
        spark, exports, str(tmp_path / "upload"), RUN_DATE, max_rows=2
    )

    paths = (tmp_path / "upload" / "APPOINTMENTS").glob("*.csv")
    rows_per_file = [
        list(csv.DictReader(path.read_text().splitlines())) for path in paths
    ]
    assert sorted(row["visit_id"] for rows in rows_per_file for row in rows) == [
        "V1",
        "V2",
        "V2",
    ]
    assert max(map(len, rows_per_file)) == 2
    assert ("APPOINTMENTS", 3, len(rows_per_file), 2) in collect_tuples(report_df)
