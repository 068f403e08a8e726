"""Test file loads with synthetic input files, some with deliberately malformed lines."""

import gzip
from pathlib import Path

from tests.exports import RUN_DATE, write_exports
from tests.helpers import to_multiset, collect_tuples
from wardhouse.plans.jobs import export_cleaned
from wardhouse.sources.schemas import AUDIT_COLUMNS
from wardhouse.sources.tables import read_table
from wardhouse.streaming.jobs import load_files


def write_file(path: Path, content: bytes) -> None:
    path.parent.mkdir(parents=True, exist_ok=True)
    path.write_bytes(content)


def test_exported_files_load_without_data_loss(spark, inbox, data_dir, tmp_path):
    export_report_df = export_cleaned(
        spark, write_exports(tmp_path / "exports"), str(inbox), RUN_DATE, max_rows=2
    )
    load_report_df = load_files(spark, str(inbox), data_dir).filter(
        "table_name <> 'TOTAL'"
    )

    assert to_multiset(
        load_report_df.select("table_name", "rows_loaded")
    ) == to_multiset(export_report_df.select("table_name", "total_rows"))
    assert ('Dry Eye, "mild"',) in collect_tuples(
        read_table(spark, data_dir, "appointments").select("diagnosis_desc")
    )
    labs_df = read_table(spark, data_dir, "lab_results").select(
        "result_value", *AUDIT_COLUMNS
    )
    assert (
        "dry,\nsee note",
        "lab_results.csv",
        "2024-12-31",
        "1.0.0",
    ) in collect_tuples(labs_df)
