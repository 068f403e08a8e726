SELECT department, test_name, year(test_date)::INT AS test_year, count(*) AS tests,
       count(DISTINCT patient_id) AS patients, count(*) FILTER (is_abnormal) AS abnormal_tests,
       avg(is_abnormal_flag) AS abnormal_rate, count(result_value_num) AS numeric_tests,
       avg(result_value_num) AS mean_value, stddev_samp(result_value_num) AS stddev_value
FROM stg_lab_results
GROUP BY ALL
