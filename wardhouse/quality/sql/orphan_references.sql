WITH children AS (
    SELECT 'fact_visits' AS fact_name,
           unnest(['patient_key', 'doctor_key', 'department_key', 'date_key']) AS key_column,
           unnest([patient_key, doctor_key, department_key, date_key::VARCHAR]) AS value, 1 AS present
    FROM fact_visits
    UNION ALL SELECT 'fact_billing', unnest(['patient_key', 'visit_key', 'date_key']),
                     unnest([patient_key, visit_key, date_key::VARCHAR]), 1 FROM fact_billing
    UNION ALL SELECT 'fact_lab_results', unnest(['patient_key', 'visit_key', 'date_key']),
                     unnest([patient_key, visit_key, date_key::VARCHAR]), 1 FROM fact_lab_results
), parents (key_column, value, known) AS (
    SELECT 'patient_key', patient_key, true FROM dim_patient
    UNION SELECT 'doctor_key', doctor_key, true FROM dim_doctor
    UNION SELECT 'department_key', department_key, true FROM dim_department
    UNION SELECT 'date_key', date_key::VARCHAR, true FROM dim_date
    UNION SELECT 'visit_key', visit_key, true FROM fact_visits
), declared (fact_name, key_column) AS (
    SELECT 'fact_visits', unnest(['patient_key', 'doctor_key', 'department_key', 'date_key'])
    UNION ALL SELECT 'fact_billing', unnest(['patient_key', 'visit_key', 'date_key'])
    UNION ALL SELECT 'fact_lab_results', unnest(['patient_key', 'visit_key', 'date_key'])
)
SELECT fact_name, key_column, count(present) AS total_rows, count(present) - count(value) AS null_rows,
       count(value) FILTER (known IS NULL) AS orphan_rows, count(DISTINCT value) FILTER (known IS NULL) AS orphan_keys
FROM declared
LEFT JOIN children USING (fact_name, key_column)
LEFT JOIN parents USING (key_column, value)
GROUP BY ALL
