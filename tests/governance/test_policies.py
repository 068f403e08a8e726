import pytest

from tests.compare import assert_matches_sql
from tests.helpers import to_multiset, create_df
from wardhouse.governance import queries
from wardhouse.governance.policies import Principal, apply_row_policy, read_governed
from wardhouse.plans.warehouse import Warehouse
from wardhouse.sql_specs import render_sql_spec

VISITS = ["P1", "P1", "P2", "p1", None]


@pytest.mark.parametrize(
    ("principal", "visible"),
    [
        (Principal("ACCOUNTADMIN"), VISITS),
        (Principal("ADMIN"), VISITS),
        (Principal("ANALYST", "D1"), VISITS),
        (Principal("DEVELOPER", "D1"), ["P1", "P1"]),
        (Principal("DEVELOPER", "d1"), []),
        (Principal("DEVELOPER"), []),
        (Principal("admin", "D1"), []),
        (Principal("PUBLIC", "D1"), []),
    ],
)
def test_row_policy_filters_rows_by_principal(spark, principal, visible):
    doctor_patient_pairs = [
        ("D1", "P1"),
        ("D1", "P1"),
        ("D1", None),
        ("D2", "P2"),
        (None, "P2"),
    ]
    visits_df = create_df(spark, "patient_id string", zip(VISITS))
    access_df = create_df(
        spark, "doctor_id string, patient_id string", doctor_patient_pairs
    )
    assert to_multiset(
        apply_row_policy(visits_df, principal, access_df)
    ) == to_multiset(zip(visible))


@pytest.mark.parametrize(
    ("role", "seen"), [("ADMIN", "dim_patient"), ("admin", "patients_masked")]
)
def test_only_admins_see_unmasked_contact_details(spark, sample_dir, role, seen):
    assert_matches_sql(
        queries.patients_masked(spark, sample_dir, role),
        render_sql_spec(seen),
        sample_dir,
    )


@pytest.mark.parametrize(
    ("role", "name"), [("ANALYST", "stg_patients"), ("PUBLIC", "fact_billing")]
)
def test_table_without_policy_requires_grant(spark, sample_dir, role, name):
    with pytest.raises(PermissionError, match=name):
        read_governed(Warehouse(spark, sample_dir), name, Principal(role))


def test_admin_views_do_not_leak_to_next_principal(spark, sample_dir):
    assert queries.run_sql(
        spark, sample_dir, "SELECT email FROM stg_patients", "ADMIN"
    ).columns == ["email"]
    with pytest.raises(PermissionError, match="stg_patients"):
        queries.run_sql(spark, sample_dir, "SELECT email FROM stg_patients", "ANALYST")
