from datetime import date, datetime
from decimal import Decimal

from tests.helpers import to_multiset, create_raw_df, collect_tuples
from wardhouse.maintenance import dimensions
from wardhouse.operators.timeline import OPEN_END_DATE
from wardhouse.plans import marts, staging


def test_upsert_doctors_keeps_latest_loaded_row_regardless_of_arrival_order(
    spark, table
):
    def build_batch(fee, year):
        record = {
            "doctor_id": "D1",
            "consultation_fee": fee,
            "_load_timestamp": datetime(year, 1, 1),
        }
        return marts.dim_doctor(
            staging.stg_doctors(create_raw_df(spark, "doctors", record, record))
        )

    fees = []
    for fee, year in [("100", 2022), ("90", 2021), (None, 2023), ("100", 2022)]:
        fees += collect_tuples(
            table.read(dimensions.upsert_doctors(table, build_batch(fee, year))).select(
                "consultation_fee"
            )
        )
    assert fees == [(Decimal(100),), (Decimal(100),), (None,), (None,)]


def test_backdated_city_change_splits_scd2_version_and_is_idempotent(spark, table):
    def build_patient_record(city, effective_date):
        return {
            "patient_id": "P1",
            "city": city,
            "effective_date": effective_date,
            "feed_seq": 1,
        }

    def collect_history():
        return to_multiset(
            dimensions.read_patient_history(table).select(
                "city", "effective_date", "expiry_date", "is_current"
            )
        )

    raw_df = create_raw_df(
        spark,
        "patients",
        build_patient_record("Lowick", "2021-01-01"),
        build_patient_record("LOWICK", "2023-01-01"),
        build_patient_record("X", "soon"),
    )
    dimensions.merge_patients(table, staging.stg_patients(raw_df))
    assert collect_history() == to_multiset(
        [("Lowick", date(2021, 1, 1), OPEN_END_DATE, True)]
    )

    for _ in range(2):
        dimensions.merge_patient_feed(
            table,
            create_raw_df(
                spark, "patient_feed", build_patient_record("hywick", "2022-01-01")
            ),
        )
        assert collect_history() == to_multiset(
            [
                ("Lowick", date(2021, 1, 1), date(2021, 12, 31), False),
                ("Hywick", date(2022, 1, 1), date(2022, 12, 31), False),
                ("Lowick", date(2023, 1, 1), OPEN_END_DATE, True),
            ]
        )
