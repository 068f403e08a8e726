WITH checked (model_name, is_valid, measure, place) AS (
    SELECT 'dim_patient', patient_key IS NOT NULL AND age IS NOT NULL AS ok, 0,
           row_number() OVER (PARTITION BY patient_key, ok)
    FROM dim_patient
    UNION ALL
    SELECT 'dim_doctor', true, 0, row_number() OVER (PARTITION BY doctor_key) FROM dim_doctor
    UNION ALL
    SELECT 'dim_department', true, 0, row_number() OVER (PARTITION BY department_key) FROM dim_department
    UNION ALL
    SELECT 'dim_date', true, 0, 1 FROM dim_date
    UNION ALL
    SELECT 'fact_visits',
           patient_key IS NOT NULL AND doctor_key IS NOT NULL AND date_key IS NOT NULL
               AND coalesce(visit_type IN ('Opd', 'Ipd', 'Emergency', 'Telehealth'), true) AS ok,
           duration_minutes,
           row_number() OVER (PARTITION BY visit_key, ok ORDER BY loaded_at DESC, patient_key, doctor_key,
               department_key NULLS FIRST, date_key, diagnosis_code NULLS FIRST, diagnosis_desc NULLS FIRST,
               visit_type NULLS FIRST, status NULLS FIRST, duration_minutes NULLS FIRST)
    FROM fact_visits
    UNION ALL
    SELECT 'fact_billing', visit_key IS NOT NULL AND total_amount IS NOT NULL AS ok, total_amount,
           row_number() OVER (PARTITION BY billing_key, ok ORDER BY loaded_at DESC, patient_key NULLS FIRST, visit_key,
               date_key NULLS FIRST, visit_type NULLS FIRST, insurance_type NULLS FIRST, total_amount)
    FROM fact_billing
    UNION ALL
    SELECT 'fact_lab_results', visit_key IS NOT NULL AS ok, is_abnormal_flag,
           row_number() OVER (PARTITION BY lab_key, ok ORDER BY loaded_at DESC, patient_key NULLS FIRST, visit_key,
               date_key NULLS FIRST, department NULLS FIRST, test_name NULLS FIRST, result_value NULLS FIRST,
               unit NULLS FIRST, normal_range NULLS FIRST, is_abnormal)
    FROM fact_lab_results
), judged AS (
    SELECT *, CASE WHEN NOT is_valid THEN 'invalid' WHEN place = 1 THEN 'published' ELSE 'duplicate' END AS outcome
    FROM checked
), names (model_name) AS (
    SELECT unnest(['dim_patient', 'dim_doctor', 'dim_department', 'dim_date', 'fact_visits', 'fact_billing',
                   'fact_lab_results'])
)
SELECT model_name, outcome, count(place) AS row_count, coalesce(sum(measure), 0)::DECIMAL(22, 2) AS measure_total
FROM (SELECT model_name, unnest(['published', 'invalid', 'duplicate']) AS outcome FROM names)
LEFT JOIN judged USING (model_name, outcome)
GROUP BY ALL
