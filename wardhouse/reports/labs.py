"""Reports on lab results by test and per-patient trends."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from wardhouse.operators.frames import drop_null_keys


def lab_abnormal_rates(labs: DataFrame) -> DataFrame:
    """Return volume, abnormal rate, and numeric result mean and standard deviation per department, test and year."""
    value = F.col("result_value_num")
    return labs.groupBy(
        "department", "test_name", F.year("test_date").alias("test_year")
    ).agg(
        F.count("*").alias("tests"),
        F.count_distinct("patient_id").alias("patients"),
        F.count_if("is_abnormal").alias("abnormal_tests"),
        (F.count_if("is_abnormal") / F.count("*")).alias("abnormal_rate"),
        F.count(value).alias("numeric_tests"),
        F.try_divide(F.sum(value).cast("double"), F.count(value)).alias("mean_value"),
        F.stddev_samp(value).alias("stddev_value"),
    )


def lab_result_changes(labs: DataFrame) -> DataFrame:
    """Return the maximum result, its change and the current streak of abnormal test days per patient, test and day.

    Results are aggregated by day first, so even a hot key's window partition is bounded by the number of days.
    """
    group_columns = ["patient_id", "test_name", "test_date"]
    daily = (
        drop_null_keys(labs, [*group_columns, "result_value_num"])
        .groupBy(group_columns)
        .agg(
            F.max("result_value_num").alias("day_value"),
            F.bool_or("is_abnormal").alias("is_abnormal"),
        )
    )
    window = Window.partitionBy("patient_id", "test_name").orderBy("test_date")
    last_normal_day_no = F.max(
        F.when(F.col("is_abnormal"), 0).otherwise(F.col("day_no"))
    ).over(window)
    return daily.withColumn("day_no", F.row_number().over(window)).select(
        *daily.columns,
        F.lag("test_date").over(window).alias("previous_date"),
        (F.col("day_value") - F.lag("day_value").over(window))
        .cast("decimal(12,2)")
        .alias("value_change"),
        (F.col("day_no") - last_normal_day_no).cast("bigint").alias("abnormal_run"),
    )
