from decimal import Decimal

import pytest
from tests.exports import RUN_DATE, write_exports
from tests.helpers import to_multiset, stopping_at_commit
from wardhouse.plans import jobs, queries
from wardhouse.plans.platform import RESULTS_TABLE
from wardhouse.plans.warehouse import models
from wardhouse.sources.tables import read_table


def test_model_is_queryable_by_name_in_sql(spark, sample_dir):
    model_df = queries.dim_department(spark, sample_dir)
    assert to_multiset(spark.sql("SELECT * FROM dim_department")) == to_multiset(
        model_df
    )


def test_end_to_end_pipeline_can_be_rerun_after_interruption(spark, tmp_path):
    exports_dir = write_exports(tmp_path / "exports")
    data_dir = str(tmp_path / "data")
    with stopping_at_commit("billing", after=True):
        jobs.run_all(spark, exports_dir, data_dir, RUN_DATE)

    assert to_multiset(
        jobs.run_all(spark, exports_dir, data_dir, RUN_DATE)
    ) == to_multiset(
        [
            ("fact_visits", 2023, 2, 1, Decimal(45)),
            ("fact_visits", None, 1, 0, Decimal(0)),
            ("fact_billing", 2023, 2, 1, Decimal(9)),
            ("fact_lab_results", 2023, 1, 1, Decimal(1)),
            ("fact_lab_results", None, 1, 1, Decimal(1)),
        ]
    )
    results_df = read_table(spark, data_dir, RESULTS_TABLE)
    assert results_df.count() == 45
    assert to_multiset(
        results_df.filter("test_name = 'unique' AND NOT passed").select(
            "table_name", "failing_rows"
        )
    ) == to_multiset([("appointments", 2), ("fact_visits", 2)])
