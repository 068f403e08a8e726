from datetime import date, datetime

import pytest
from pyspark.sql import Observation
from pyspark.sql import functions as F

from tests.helpers import create_raw_df, collect_tuples
from wardhouse.learning import queries, risk
from wardhouse.plans.staging import stg_appointments, stg_billing
from wardhouse.plans.warehouse import Warehouse

MODELS = [(queries.no_show_model, "no_show"), (queries.overdue_bill_model, "overdue")]


@pytest.mark.parametrize(("model", "label"), MODELS)
def test_model_meets_auc_and_calibration_thresholds_on_holdout_year(
    spark, medium_dir, model, label
):
    scores = model(spark, medium_dir).toArrow().to_pandas()
    n_positive = scores[label].sum()
    n_negative = (1 - scores[label]).sum()
    positive_rank_sum = scores["probability"].rank()[scores[label] == 1].sum()
    roc_auc = (positive_rank_sum - n_positive * (n_positive + 1) / 2) / (
        n_positive * n_negative
    )

    assert len(scores) > 1000
    assert roc_auc > 0.7
    assert scores["probability"].mean() == pytest.approx(scores[label].mean(), abs=0.02)


@pytest.mark.parametrize(("model", "label"), MODELS)
def test_edge_case_records_are_scored_once(spark, awkward_dir, model, label):
    ids, dates, _, probabilities = zip(
        *collect_tuples(model(spark, awkward_dir)), strict=True
    )
    assert len(ids) == len(set(ids))
    assert min(dates) >= queries.SCORE_FROM
    assert all(0 < probability < 1 for probability in probabilities)


def test_overdue_bill_scores_have_no_label_leakage(spark, sample_dir):
    bills = Warehouse(spark, sample_dir)["stg_billing"]
    bills = bills.join(
        bills.groupBy("billing_id").count().filter("count = 1"),
        "billing_id",
        "left_semi",
    )
    is_scored_and_paid = (F.year("billing_date") >= 2024) & (
        F.col("payment_status") == "Paid"
    )
    relabeled_bills = bills.withColumn(
        "payment_status",
        F.when(is_scored_and_paid, "Overdue").otherwise(bills.payment_status),
    )

    def get_scores(df):
        return dict(
            collect_tuples(
                risk.score_overdue_bills(df, queries.SCORE_FROM).select(
                    "billing_id", "probability"
                )
            )
        )

    assert get_scores(relabeled_bills) == pytest.approx(get_scores(bills))


def test_latest_visit_record_gets_smoothed_rate_without_positive_training_labels(spark):
    def make_visit(visit_id, visit_date, status, load_year):
        return {
            "visit_id": visit_id,
            "visit_date": visit_date,
            "status": status,
            "_load_timestamp": datetime(load_year, 6, 1),
        }

    visits = [
        make_visit("V1", "2023-01-01", "Completed", 2023),
        make_visit("V2", "2024-02-01", "Completed", 2023),
        make_visit("V2", "2024-01-01", "no-show", 2024),
        make_visit("V3", "2024-01-01", "Cancelled", 2024),
    ]
    scores = risk.score_no_shows(
        stg_appointments(create_raw_df(spark, "appointments", *visits)),
        queries.SCORE_FROM,
    )
    assert collect_tuples(scores) == [("V2", date(2024, 1, 1), 1, pytest.approx(1 / 3))]


def test_scores_visits_in_session_with_observed_metrics(spark):
    spark.range(1).observe(Observation(), F.count("*")).collect()
    visits = [
        {
            "visit_id": f"{visit_type}{year}",
            "visit_date": f"{year}-02-01",
            "visit_type": visit_type,
            "status": status,
        }
        for year in (2022, 2023, 2024)
        for visit_type, status in (("OPD", "No-Show"), ("IPD", "Completed"))
    ]
    scores = risk.score_no_shows(
        stg_appointments(create_raw_df(spark, "appointments", *visits)),
        queries.SCORE_FROM,
    )
    probabilities = dict(collect_tuples(scores.select("visit_id", "probability")))
    assert probabilities["OPD2024"] > 0.5 > probabilities["IPD2024"]


def test_scores_bills_in_session_with_observed_metrics(spark):
    spark.range(1).observe(Observation(), F.count("*")).collect()
    bills = [
        {
            "billing_id": f"{visit_type}{year}",
            "billing_date": f"{year}-02-01",
            "visit_type": visit_type,
            "payment_status": status,
        }
        for year in (2022, 2023, 2024)
        for visit_type, status in (("OPD", "Overdue"), ("IPD", "Paid"))
    ]
    scores = risk.score_overdue_bills(
        stg_billing(create_raw_df(spark, "billing", *bills)), queries.SCORE_FROM
    )
    probabilities = dict(collect_tuples(scores.select("billing_id", "probability")))
    assert probabilities["OPD2024"] > 0.5 > probabilities["IPD2024"]
