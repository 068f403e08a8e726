WITH everything AS (
    SELECT unnest(['ACCOUNTADMIN', 'ADMIN', 'ANALYST']) AS role_name, count(*) AS visits,
           count(DISTINCT patient_id) AS patients
    FROM fact_visits
), assigned AS (
    SELECT granted.doctor_id AS user_name, 'DEVELOPER' AS role_name, count(*) AS visits,
           count(DISTINCT patient_id) AS patients
    FROM (SELECT DISTINCT * FROM doctor_patient_access) granted
    JOIN fact_visits USING (patient_id)
    GROUP BY ALL
)
SELECT user_name, role_name, coalesce(everything.visits, assigned.visits, 0) AS visible_rows,
       coalesce(everything.patients, assigned.patients, 0) AS visible_patients
FROM user_roles
LEFT JOIN everything USING (role_name)
LEFT JOIN assigned USING (user_name, role_name)
