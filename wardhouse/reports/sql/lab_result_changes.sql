WITH daily AS (
    SELECT patient_id, test_name, test_date, max(result_value_num) AS day_value, bool_or(is_abnormal) AS is_abnormal
    FROM stg_lab_results
    WHERE patient_id IS NOT NULL AND test_name IS NOT NULL AND test_date IS NOT NULL AND result_value_num IS NOT NULL
    GROUP BY ALL
), changes AS (
    SELECT *, lag(test_date) OVER series AS previous_date,
           (day_value - lag(day_value) OVER series)::DECIMAL(12, 2) AS value_change,
           count(*) FILTER (NOT is_abnormal) OVER series AS normal_days
    FROM daily
    WINDOW series AS (PARTITION BY patient_id, test_name ORDER BY test_date)
)
SELECT * EXCLUDE (normal_days),
       count(*) FILTER (is_abnormal) OVER (PARTITION BY patient_id, test_name, normal_days ORDER BY test_date)
           AS abnormal_run
FROM changes
