WITH pairs AS (
    SELECT 'ADMIN' AS role_name, v.patient_id, dob, email, phone FROM fact_visits v JOIN dim_patient USING (patient_key)
    UNION ALL
    SELECT 'ANALYST', v.patient_id, dob, email, phone FROM fact_visits v JOIN patients_masked USING (patient_key)
    UNION ALL
    SELECT 'DEVELOPER', v.patient_id, dob, email, phone FROM visits_row_policy v JOIN patients_masked USING (patient_key)
)
SELECT role_name, dob, count(*) AS visit_rows, count(DISTINCT patient_id) AS patients,
       count(DISTINCT email) AS emails, count(DISTINCT phone) AS phones
FROM pairs
GROUP BY ALL
