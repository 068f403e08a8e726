WITH abnormal AS (
    SELECT patient_id, count(DISTINCT lab_id) AS abnormal_count, max(test_date) AS last_abnormal_date
    FROM stg_lab_results
    WHERE is_abnormal AND test_date BETWEEN DATE '2024-10-03' AND DATE '2024-12-31'
    GROUP BY patient_id
), contacts AS (
    FROM stg_patients
    WHERE is_current
    QUALIFY row_number() OVER (PARTITION BY patient_id ORDER BY effective_date DESC, full_name, email, phone, dob) = 1
)
SELECT DISTINCT doctor_id, patient_id, full_name, left(email, 1) || '***@***.***' AS email,
       '***-***-' || right(phone, 4) AS phone, make_date(year(dob), 1, 1) AS dob, abnormal_count, last_abnormal_date
FROM doctor_patient_access
JOIN contacts USING (patient_id)
JOIN abnormal USING (patient_id)
WHERE doctor_id IN (SELECT user_name FROM user_roles WHERE role_name = 'DEVELOPER')
