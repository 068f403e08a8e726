"""Risk models for no-shows and overdue bills, trained on historical outcomes."""

from collections.abc import Mapping, Sequence
from datetime import date

from pyspark.ml.classification import LogisticRegression, LogisticRegressionModel
from pyspark.ml.feature import FeatureHasher
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wardhouse.functions.dates import date_literal
from wardhouse.functions.rules import flag_int
from wardhouse.operators.frames import drop_null_keys
from wardhouse.operators.joins import lookup_join
from wardhouse.operators.ranking import keep_first
from wardhouse.sources.scratch import ScratchFolder, materialize

# Categories are hashed into a fixed number of features, so dirty or unseen values cannot grow the model.
_NUM_HASHED_FEATURES = 1 << 12

# Number of observations at which a target encoding gets half of its full weight.
_SMOOTHING_WEIGHT = 10


def score_outcomes(
    df: DataFrame,
    label_col: str,
    is_train: Column,
    *,
    keep: Sequence[str],
    features: Mapping[str, Column],
    track_records: Sequence[str],
) -> DataFrame:
    """Fit a logistic regression on the training rows and predict a ``probability`` of the 0/1 label for the rest.

    String features are categorical and the rest are numeric; null features are ignored. Each id column in
    ``track_records`` is target-encoded as an additional feature. If all training rows have the same label,
    no model is fitted and every scored row gets the same smoothed rate.
    """
    feature_exprs = [feature.alias(name) for name, feature in features.items()]
    df = materialize(
        df.select(
            *keep, label_col, *track_records, *feature_exprs, is_train.alias("is_past")
        ),
        "cases",
    )
    num_train, num_positive = (
        df.filter("is_past")
        .agg(F.count("*"), F.count_if(F.col(label_col) == 1))
        .first()
    )
    if num_positive in (0, num_train):
        smoothed_rate = F.lit((num_positive + 1) / (num_train + 2))
        return df.filter(~F.col("is_past")).select(
            *keep, label_col, smoothed_rate.alias("probability")
        )

    encoded = df
    for key in track_records:
        encoded = _with_target_encoding(
            encoded, df.filter("is_past"), key, label_col, num_positive / num_train
        )
    input_cols = [*features, *[f"{key}_record" for key in track_records]]
    vectors = FeatureHasher(
        inputCols=input_cols, outputCol="features", numFeatures=_NUM_HASHED_FEATURES
    ).transform(encoded)

    estimator = LogisticRegression(
        labelCol=label_col, regParam=0.002, maxIter=50, tol=1e-4
    )
    scored = _fit(estimator, vectors.filter("is_past")).transform(
        vectors.filter(~F.col("is_past"))
    )
    return scored.select(
        *keep, label_col, vector_to_array("probability")[1].alias("probability")
    )


def _fit(estimator: LogisticRegression, train_df: DataFrame) -> LogisticRegressionModel:
    """Fit the model, then save and reload it to drop its training summary.

    The summary would ship the session to the executors, and a session with observed metrics is not serialisable.
    """
    with ScratchFolder(train_df.sparkSession, "model") as scratch:
        path = f"{scratch.path}/regression"
        estimator.fit(train_df).save(path)
        return LogisticRegressionModel.load(path)


def _with_target_encoding(
    df: DataFrame, train_df: DataFrame, key: str, label_col: str, base_rate: float
) -> DataFrame:
    """Add a target encoding: the key's positive rate minus the base rate, shrunk towards 0 for small samples.

    Training rows use leave-one-out encoding to prevent label leakage.
    """
    key_stats = train_df.groupBy(key).agg(
        F.count("*").alias("outcomes"), F.sum(label_col).alias("events")
    )
    is_train = flag_int("is_past")
    num_samples = F.col("outcomes") - is_train
    num_positive = F.col("events") - is_train * F.col(label_col)
    encoding = (num_positive - base_rate * num_samples) / (
        num_samples + _SMOOTHING_WEIGHT
    )
    return (
        lookup_join(df, key_stats, [key])
        .withColumn(f"{key}_record", encoding)
        .drop("outcomes", "events")
    )


def _get_latest_outcomes(
    df: DataFrame,
    key: str,
    date_col: str,
    status_col: str,
    negative: str,
    positive: str,
    label_col: str,
) -> DataFrame:
    """Label the dated rows that have a negative or positive status, and keep the latest loaded row per key."""
    resolved = drop_null_keys(
        df.filter(F.col(status_col).isin(negative, positive)), [date_col]
    )
    labelled = resolved.withColumn(label_col, flag_int(F.col(status_col) == positive))
    return keep_first(
        labelled,
        [key],
        [F.desc("loaded_at"), F.desc(date_col), F.desc(label_col), *df.columns],
    )


def _log_scale(value: Column) -> Column:
    return F.log1p(F.greatest(value, F.lit(0)))


def score_no_shows(visits: DataFrame, score_from: date) -> DataFrame:
    """Train on visits before ``score_from`` and score the rest, using features known at booking time."""
    input_cols = "visit_id patient_id doctor_id department visit_type visit_date created_at status loaded_at".split()
    labelled = _get_latest_outcomes(
        visits.select(input_cols),
        "visit_id",
        "visit_date",
        "status",
        "Completed",
        "No-Show",
        "no_show",
    )
    lead_days = F.datediff("visit_date", F.col("created_at").cast("date"))
    return score_outcomes(
        labelled,
        "no_show",
        F.col("visit_date") < date_literal(score_from),
        keep=["visit_id", "visit_date"],
        features={
            "department": F.col("department"),
            "visit_type": F.col("visit_type"),
            "weekday": F.dayname("visit_date"),
            "lead_days": F.least(F.greatest(lead_days, F.lit(0)), F.lit(90)),
            "lead_unknown": lead_days.isNull(),
        },
        track_records=["patient_id", "doctor_id"],
    )


def score_overdue_bills(bills: DataFrame, score_from: date) -> DataFrame:
    """Train on bills before ``score_from`` and score the rest, using features known at billing time."""
    input_cols = "billing_id patient_id billing_date visit_type insurance_type total_amount patient_due".split()
    bills = bills.select(*input_cols, "payment_status", "loaded_at")
    return score_outcomes(
        _get_latest_outcomes(
            bills,
            "billing_id",
            "billing_date",
            "payment_status",
            "Paid",
            "Overdue",
            "overdue",
        ),
        "overdue",
        F.col("billing_date") < date_literal(score_from),
        keep=["billing_id", "billing_date"],
        features={
            "insurance_type": F.col("insurance_type"),
            "visit_type": F.col("visit_type"),
            "total_size": _log_scale(F.col("total_amount")),
            "due_size": _log_scale(F.col("patient_due")),
            "due_unknown": ~(F.col("patient_due") > 0).eqNullSafe(True),
        },
        track_records=["patient_id"],
    )
