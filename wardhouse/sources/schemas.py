"""Explicit schemas for all warehouse inputs. Schemas are never inferred."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import (
    DataType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)


def _build_schema(column_names: str, **column_types: DataType) -> StructType:
    """Build a schema from space-separated ``column_names``, in order. Types default to string."""
    return StructType(
        [
            StructField(name, column_types.get(name, StringType()))
            for name in column_names.split()
        ]
    )


# Schemas of the six CSV exports, with columns in file order. The first column is the key.
SOURCE_SCHEMAS = {
    "patients": _build_schema(
        "patient_id first_name last_name dob gender city state zip_code insurance_type blood_group "
        "phone email effective_date expiry_date is_current created_at"
    ),
    "doctors": _build_schema(
        "doctor_id first_name last_name specialization department qualification hire_date "
        "experience_years consultation_fee is_active created_at",
        experience_years=IntegerType(),
        consultation_fee=DoubleType(),
    ),
    "departments": _build_schema(
        "department_id department_name floor building head_doctor_id created_at",
        floor=IntegerType(),
    ),
    "appointments": _build_schema(
        "visit_id patient_id doctor_id department visit_date visit_type diagnosis_code diagnosis_desc "
        "status duration_minutes follow_up_needed created_at",
        duration_minutes=IntegerType(),
    ),
    "lab_results": _build_schema(
        "lab_id visit_id patient_id department test_name test_date result_value unit normal_range "
        "is_abnormal reviewed_by created_at"
    ),
    "billing": _build_schema(
        "billing_id visit_id patient_id billing_date visit_type insurance_type total_amount "
        "insurance_covered patient_due payment_status payment_method created_at",
        total_amount=DoubleType(),
        insurance_covered=DoubleType(),
        patient_due=DoubleType(),
    ),
}

SOURCE_TABLES = tuple(SOURCE_SCHEMAS)
SOURCE_COLUMNS = {
    table: tuple(schema.names) for table, schema in SOURCE_SCHEMAS.items()
}
KEYS = {table: columns[0] for table, columns in SOURCE_COLUMNS.items()}

# String columns that are parsed as dates during ingestion.
INGEST_DATES = {
    "patients": ("dob", "effective_date"),
    "appointments": ("visit_date",),
    "lab_results": ("test_date",),
    "billing": ("billing_date",),
}

AUDIT_COLUMNS = ("_source_file", "_ingestion_date", "_ingest_ver")
TABLES_WITHOUT_LINEAGE = ("departments",)


def _build_landing_schema(*column_names: str) -> StructType:
    """Build a landing table schema: raw, unvalidated string columns plus the load timestamp."""
    return _build_schema(
        " ".join([*column_names, "_load_timestamp"]),
        feed_seq=LongType(),
        _load_timestamp=TimestampNTZType(),
    )


# Audit columns missing from a delivered table (such as departments) are read as null.
LANDING_SCHEMAS = {
    table: _build_landing_schema(*columns, *AUDIT_COLUMNS)
    for table, columns in SOURCE_COLUMNS.items()
}

_PATIENT_DETAILS = SOURCE_COLUMNS["patients"][
    : SOURCE_COLUMNS["patients"].index("effective_date") + 1
]

TABLE_SCHEMAS = LANDING_SCHEMAS | {
    "appointment_feed": _build_landing_schema(
        "feed_seq", "change_action", *SOURCE_COLUMNS["appointments"]
    ),
    "patient_feed": _build_landing_schema("feed_seq", *_PATIENT_DETAILS),
    "doctor_patient_access": _build_schema("doctor_id patient_id"),
    "user_roles": _build_schema("user_name role_name"),
    "source_lines": _build_schema(
        "file_name line_no target_table line_text", line_no=LongType()
    ),
}


def get_source_columns(table_column: str) -> Column:
    """Return an array of source column names for the table named in ``table_column``, or null if it is unknown."""
    column_arrays = F.array(*[F.lit(list(names)) for names in SOURCE_COLUMNS.values()])
    return F.try_element_at(
        F.map_from_arrays(F.lit(list(SOURCE_COLUMNS)), column_arrays),
        F.col(table_column),
    )
