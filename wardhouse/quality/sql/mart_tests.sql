WITH declared (table_name, column_name, tests, accepted, found) AS (
    SELECT 'dim_patient', 'patient_key', ['not_null', 'unique'], [], list(patient_key) FROM dim_patient
    UNION ALL SELECT 'dim_patient', 'patient_id', ['not_null'], [], list(patient_id) FROM dim_patient
    UNION ALL SELECT 'dim_patient', 'age', ['not_null'], [], list(age::VARCHAR) FROM dim_patient
    UNION ALL SELECT 'dim_patient', 'gender', ['accepted_values'], ['M', 'F', 'O', 'U'], list(gender) FROM dim_patient
    UNION ALL SELECT 'dim_doctor', 'doctor_key', ['not_null', 'unique'], [], list(doctor_key) FROM dim_doctor
    UNION ALL SELECT 'dim_doctor', 'doctor_id', ['not_null'], [], list(doctor_id) FROM dim_doctor
    UNION ALL SELECT 'dim_department', 'department_key', ['not_null', 'unique'], [], list(department_key)
        FROM dim_department
    UNION ALL SELECT 'dim_date', 'date_key', ['not_null', 'unique'], [], list(date_key::VARCHAR) FROM dim_date
    UNION ALL SELECT 'dim_date', 'year', ['not_null'], [], list(year::VARCHAR) FROM dim_date
    UNION ALL SELECT 'fact_visits', 'visit_key', ['not_null', 'unique'], [], list(visit_key) FROM fact_visits
    UNION ALL SELECT 'fact_visits', 'visit_id', ['not_null'], [], list(visit_id) FROM fact_visits
    UNION ALL SELECT 'fact_visits', 'patient_key', ['not_null'], [], list(patient_key) FROM fact_visits
    UNION ALL SELECT 'fact_visits', 'doctor_key', ['not_null'], [], list(doctor_key) FROM fact_visits
    UNION ALL SELECT 'fact_visits', 'date_key', ['not_null'], [], list(date_key::VARCHAR) FROM fact_visits
    UNION ALL SELECT 'fact_visits', 'visit_type', ['accepted_values'], ['Opd', 'Ipd', 'Emergency', 'Telehealth'],
        list(visit_type) FROM fact_visits
    UNION ALL SELECT 'fact_billing', 'billing_key', ['not_null', 'unique'], [], list(billing_key) FROM fact_billing
    UNION ALL SELECT 'fact_billing', 'visit_key', ['not_null'], [], list(visit_key) FROM fact_billing
    UNION ALL SELECT 'fact_billing', 'total_amount', ['not_null'], [], list(total_amount::VARCHAR) FROM fact_billing
    UNION ALL SELECT 'fact_lab_results', 'lab_key', ['not_null', 'unique'], [], list(lab_key) FROM fact_lab_results
    UNION ALL SELECT 'fact_lab_results', 'visit_key', ['not_null'], [], list(visit_key) FROM fact_lab_results
    UNION ALL SELECT 'fact_lab_results', 'is_abnormal_flag', ['accepted_values'], ['0', '1'],
        list(is_abnormal_flag::VARCHAR) FROM fact_lab_results
), counted AS (
    SELECT table_name, column_name, value, count(*) AS n
    FROM (SELECT table_name, column_name, unnest(found) AS value FROM declared)
    GROUP BY ALL
), judged AS (
    SELECT *, n > 0 AND CASE test_name WHEN 'not_null' THEN value IS NULL WHEN 'unique' THEN value IS NOT NULL AND n > 1
                        ELSE NOT list_contains(accepted, value) END AS fails
    FROM (SELECT table_name, column_name, accepted, unnest(tests) AS test_name FROM declared)
    LEFT JOIN counted USING (table_name, column_name)
)
SELECT table_name, column_name, test_name, sum(if(fails, n, 0))::BIGINT AS failing_rows,
       count(value) FILTER (fails) AS failing_values, count(*) FILTER (fails) = 0 AS passed
FROM judged
GROUP BY ALL
