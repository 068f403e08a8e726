"""Entry points for governed reads and access audits on a data directory."""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wardhouse.governance import access
from wardhouse.governance.policies import (
    ANALYST_ROLE,
    DOCTOR_ROLE,
    Principal,
    read_governed,
)
from wardhouse.governance.sql_gate import run_governed_query
from wardhouse.operators.frames import union_all
from wardhouse.plans.warehouse import Warehouse
from wardhouse.settings import RUN_DATE
from wardhouse.sources.scratch import resolve_output_dir
from wardhouse.sources.tables import get_versioned_table

# Example query whose result depends on the row policy and all three column masks.
VISITS_BY_BIRTH_DATE = """
SELECT dob, count(*) AS visit_rows, count(DISTINCT visit.patient_id) AS patients,
       count(DISTINCT email) AS emails, count(DISTINCT phone) AS phones
FROM fact_visits visit JOIN dim_patient USING (patient_key)
GROUP BY dob
"""


def access_map_build(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Build and write the doctor-to-patient access table from the visit history."""
    table = get_versioned_table(
        spark, resolve_output_dir(spark, output_dir), "doctor_patient_access"
    )
    return access.build_access_map(Warehouse(spark, data_dir)["fact_visits"], table)


def visits_row_policy(
    spark: SparkSession, data_dir: str, role: str = DOCTOR_ROLE, user: str = "D0000001"
) -> DataFrame:
    """Read the visit fact table as the given user and role; doctors see only their assigned patients."""
    return read_governed(
        Warehouse(spark, data_dir), "fact_visits", Principal(role, user)
    )


def patients_masked(
    spark: SparkSession,
    data_dir: str,
    role: str = ANALYST_ROLE,
    run_date: date = RUN_DATE,
) -> DataFrame:
    """Read the patient dimension as the given role, masking email, phone and birth date for non-administrators."""
    return read_governed(
        Warehouse(spark, data_dir, run_date), "dim_patient", Principal(role)
    )


def run_sql(
    spark: SparkSession,
    data_dir: str,
    statement: str,
    role: str = ANALYST_ROLE,
    user: str | None = None,
) -> DataFrame:
    """Run a SQL query on the tables granted to a role, with the row policy and column masks applied."""
    return run_governed_query(spark, data_dir, Principal(role, user), statement)


def governed_sql(
    spark: SparkSession,
    data_dir: str,
    statement: str = VISITS_BY_BIRTH_DATE,
    roles: Sequence[str] = ("ADMIN", ANALYST_ROLE, DOCTOR_ROLE, "PUBLIC"),
    user: str = "D0000001",
) -> DataFrame:
    """Run the same SQL query as one user under several roles and union the results for comparison."""
    return union_all(
        run_sql(spark, data_dir, statement, role, user).select(
            F.lit(role).alias("role_name"), "*"
        )
        for role in roles
    )


def patient_sample_by_role(
    spark: SparkSession, data_dir: str, size: int = 5
) -> DataFrame:
    """Return the same patient sample for each role to verify column masking."""
    return access.sample_by_role(Warehouse(spark, data_dir)["dim_patient"], size)


def row_policy_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Audit access by counting the visit rows and patients visible to each user in each of their roles."""
    warehouse = Warehouse(spark, data_dir)
    visits = warehouse.counted("fact_visits", patient_key=False)
    return access.row_policy_audit(
        visits, *warehouse.read("doctor_patient_access", "user_roles")
    )


def access_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Audit each doctor's assignments by counting patients assigned without a visit or booked without access."""
    return access.access_drift(
        *Warehouse(spark, data_dir).read("doctor_patient_access", "stg_appointments")
    )


def governed_doctor_worklist(
    spark: SparkSession, data_dir: str, run_date: date = RUN_DATE, days: int = 90
) -> DataFrame:
    """List each doctor's assigned patients with recent abnormal results, with contact details masked."""
    tables = Warehouse(spark, data_dir).read(
        "user_roles", "doctor_patient_access", "stg_patients", "stg_lab_results"
    )
    return access.doctor_worklist(*tables, run_date, days)
