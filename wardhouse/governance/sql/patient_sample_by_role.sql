WITH first_five AS (
    SELECT (row_number() OVER (ORDER BY patient_id, full_name, email, phone, dob))::INT AS sample_no,
           patient_id, full_name, email, phone, dob
    FROM dim_patient
    QUALIFY sample_no <= 5
)
SELECT unnest(['ACCOUNTADMIN', 'ADMIN']) AS role_name, * FROM first_five
UNION ALL
SELECT unnest(['DEVELOPER', 'ANALYST']), sample_no, patient_id, full_name, left(email, 1) || '***@***.***',
       '***-***-' || right(phone, 4), make_date(year(dob), 1, 1)
FROM first_five
