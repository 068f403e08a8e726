from datetime import date
from hashlib import md5

from tests.compare import assert_matches_sql
from tests.helpers import to_multiset, create_raw_df
from wardhouse.plans import marts, staging
from wardhouse.plans.warehouse import Warehouse
from wardhouse.sql_specs import render_sql_spec


def key(text: str) -> str:
    return md5(text.encode()).hexdigest()


def version(patient_id, effective_date, is_current):
    return {
        "patient_id": patient_id,
        "effective_date": effective_date,
        "is_current": is_current,
    }


def test_dim_date_matches_sql_spec(spark, sample_dir):
    assert_matches_sql(marts.dim_date(spark), render_sql_spec("dim_date"), sample_dir)


def test_dim_date_range_extends_with_run_date(spark, sample_dir):
    assert (
        Warehouse(spark, sample_dir, date(2025, 1, 2))["dim_date"].count() == 1461 + 365
    )


def test_fact_uses_current_patient_key_or_falls_back_to_patient_id_hash(spark):
    patient_versions = [
        version("P1", "2021-01-01", "N"),
        version("P1", "2022-05-06", "y"),
        version("P2", "soon", "Y"),
    ]
    patients_df = staging.stg_patients(
        create_raw_df(spark, "patients", *patient_versions)
    )
    billing_df = create_raw_df(
        spark,
        "billing",
        *[
            {"billing_id": "B", "patient_id": patient_id}
            for patient_id in ("P1", "P2", "p1", None)
        ]
    )

    assert to_multiset(
        marts.dim_patient(patients_df).select("patient_key")
    ) == to_multiset([(key("P12021-01-01"),), (key("P12022-05-06"),), (None,)])
    assert to_multiset(
        marts.fact_billing(staging.stg_billing(billing_df), patients_df).select(
            "patient_key"
        )
    ) == to_multiset([(key("P12022-05-06"),), (key("P2"),), (key("p1"),), (None,)])


def test_fact_visits_fans_out_on_duplicate_dimension_rows_and_keeps_unmatched_visits(
    spark,
):
    matched_visit = {
        "visit_id": "V1",
        "patient_id": "P1",
        "doctor_id": "D1",
        "department": "EYE clinic",
    }
    fact_df = marts.fact_visits(
        staging.stg_appointments(
            create_raw_df(
                spark,
                "appointments",
                matched_visit,
                {"visit_id": "V2"},
                {"patient_id": "P1"},
            )
        ),
        staging.stg_patients(
            create_raw_df(spark, "patients", *[version("P1", "2021-01-01", "Y")] * 2)
        ),
        staging.stg_doctors(
            create_raw_df(spark, "doctors", *[{"doctor_id": "D1"}] * 3)
        ),
        staging.stg_departments(
            create_raw_df(
                spark,
                "departments",
                {"department_id": "E1", "department_name": "eye Clinic"},
            )
        ),
    )
    assert to_multiset(fact_df.select("visit_id", "doctor_key", "department_key")) == {
        ("V1", key("D1"), key("E1")): 6,
        ("V2", None, None): 1,
    }
