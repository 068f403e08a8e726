"""Generate edge-case and empty copies of the sample tables.

All values are synthetic, and most are intentionally malformed.
"""

import random
from datetime import datetime
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

from wardhouse.sources.schemas import TABLE_SCHEMAS

EDGE_CASE_STRINGS = (
    *(None, None, None, "", " ", "\t", "NULL", "null", "None", " None "),
    *(
        'say "hi", then go',
        '"',
        '""',
        "back\\",
        '\\"',
        "two\nlines",
        "a\r\nb",
        "end\r",
        "#note",
    ),
    *("ÉCOLE d'été", "x-RAY/scan_2 (new)", "a- b", "a=b`c", "😀 ok"),
)
EDGE_CASE_DATES = (
    *(
        "2021-1-5",
        "01/05/2021",
        "2023-02-29",
        "2024-02-29",
        "2021-01-05 junk",
        "2021-01-055",
        "21-01-05",
    ),
    *(
        " 2022-03-04",
        "2022-03-04\n",
        "0000-01-01",
        "0001-01-01",
        "1582-10-10",
        "9999-12-31",
    ),
    *(
        "2020-12-31",
        "2021-01-01",
        "2024-10-02",
        "2024-10-03",
        "2024-12-01",
        "2024-12-02",
        "2025-01-01",
    ),
)
EDGE_CASE_TIMESTAMPS = (
    *(
        "2021-03-14 02:30:00",
        "2021-01-01 24:00:00",
        "2021-01-01 23:59:60",
        "2021-01-01T10:00:00",
    ),
    *(
        "2021-01-01 10:00:00.5",
        "2021-01-01 10:00",
        "0001-01-01 00:00:00",
        "9999-12-31 23:59:59",
    ),
)
EDGE_CASE_NUMBERS = (
    *(
        "0",
        "-0.001",
        "0.004",
        "0.005",
        "-2.5",
        "480.4",
        "480.5",
        " 12 ",
        "\t12",
        "+7",
        "1.5E3",
        "25e-1",
        ".5",
        "5.",
    ),
    *(
        "2147483647",
        "2147483648",
        "99999999.995",
        "9999999999.99",
        "1,200.50",
        "$5",
        "NaN",
        "Infinity",
        "1d",
        "١٢",
    ),
)
EDGE_CASE_RANGES = (
    "1-5",
    "1 - 5",
    "<0.05",
    "< 10",
    "0.001-99.999",
    "5-1",
    "-1-5",
    "1.-5",
    ">3",
    "0-1000000000000",
)
EDGE_CASE_CSV_LINES = (
    "",
    ",",
    '"',
    '"a"b,c',
    'a"b,"c""d"',
    '"open,1,2',
    "a;b;c",
    '""',
    ",,,,,,,,,,,",
    '"x" ,,,,,,,,,,,',
)

# Load timestamps at and around job cutoffs, plus one that falls in a DST gap.
LOAD_TIMES = (
    *(
        datetime(2021, 1, 3),
        datetime(2021, 3, 14, 2, 30),
        datetime(2024, 12, 2),
        datetime(2024, 12, 31, 23, 59, 59),
    ),
    *(
        datetime(2025, 1, 1),
        datetime(2025, 1, 5, 23, 59, 59, 999999),
        datetime(2025, 1, 6),
        datetime(2025, 1, 12),
    ),
)

_NUMERIC_COLUMNS = (
    *(
        "experience_years",
        "consultation_fee",
        "floor",
        "duration_minutes",
        "result_value",
    ),
    *("total_amount", "insurance_covered", "patient_due"),
)


def _get_edge_case_values(column: str) -> tuple[str | None, ...]:
    if column == "dob" or column.endswith("_date"):
        return EDGE_CASE_DATES
    if column in _NUMERIC_COLUMNS:
        return EDGE_CASE_NUMBERS
    return {"created_at": EDGE_CASE_TIMESTAMPS, "normal_range": EDGE_CASE_RANGES}.get(
        column, EDGE_CASE_STRINGS
    )


def _corrupt_row(row: dict, source_rows: list[dict], rng: random.Random) -> dict:
    """Return a copy with about 10% of string values replaced, some with values from other rows to force collisions."""
    corrupted_row = dict(row)
    for column, value in row.items():
        if isinstance(value, str) and column != "change_action" and rng.random() < 0.1:
            variants = (value.lower(), value.upper(), f" {value}", f"{value} ")
            colliding_values = [source_row[column] for source_row in source_rows[:5]]
            corrupted_row[column] = rng.choice(
                rng.choice(
                    [
                        EDGE_CASE_STRINGS,
                        _get_edge_case_values(column),
                        variants,
                        colliding_values,
                    ]
                )
            )
    if "_load_timestamp" in row and rng.random() < 0.1:
        corrupted_row["_load_timestamp"] = rng.choice(LOAD_TIMES)
    return corrupted_row


def _corrupt_lines(lines: list[dict], rng: random.Random) -> list[dict]:
    """Inject malformed lines, lines routed to the wrong table, and files with missing, invalid or irregular headers."""
    corrupted_lines = []
    for line in lines:
        if line["line_no"] > 1 and rng.random() < 0.1:
            line = line | rng.choice(
                [
                    {"line_text": rng.choice(EDGE_CASE_CSV_LINES)},
                    {"target_table": "appointments"},
                ]
            )
        corrupted_lines.append(line)
    headers = {
        "headless": None,
        "unclosed": '"visit_id,status,visit_id',
        "odd": ' Visit_ID ,"STATUS",visit_id',
    }
    for name, header in headers.items():
        for target in ("appointments", "Billing", "unknown"):
            numbered_lines = enumerate(
                [header, 'V1," None ",V2', '" V""3 ",\t,', *EDGE_CASE_CSV_LINES],
                start=1,
            )
            file_metadata = {
                "file_name": f"{name}_{target}.csv",
                "target_table": target,
            }
            corrupted_lines += [
                file_metadata | {"line_no": line_no, "line_text": text}
                for line_no, text in numbered_lines
                if text is not None
            ]
    return corrupted_lines


def write_edge_case_tables(sample_dir: str, output_dir: Path, seed: int = 0) -> None:
    """Write corrupted copies of the sample tables, adding both exact and independently corrupted duplicate rows."""
    rng = random.Random(seed)
    for table in TABLE_SCHEMAS:
        sample = pq.read_table(f"{sample_dir}/{table}.parquet")
        rows = sample.to_pylist()
        if table == "source_lines":
            rows = _corrupt_lines(rows, rng)
        elif table != "user_roles":
            rows = [
                _corrupt_row(row, rows, rng)
                for row in rows + rng.sample(rows, len(rows) // 5)
            ]
            rows += rng.sample(rows, len(rows) // 10)
        rng.shuffle(rows)
        if "feed_seq" in sample.column_names:
            rows = [row | {"feed_seq": feed_seq} for feed_seq, row in enumerate(rows)]
        pq.write_table(
            pa.Table.from_pylist(rows, sample.schema), output_dir / f"{table}.parquet"
        )


def write_empty_tables(sample_dir: str, output_dir: Path) -> None:
    for table in TABLE_SCHEMAS:
        pq.write_table(
            pq.read_schema(f"{sample_dir}/{table}.parquet").empty_table(),
            output_dir / f"{table}.parquet",
        )
