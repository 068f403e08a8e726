WITH trimmed AS (SELECT nullif(trim(COLUMNS('^[a-z]'), ' '), '') FROM patients)
SELECT *, count(*) OVER (PARTITION BY patient_id, effective_date) AS copies
FROM trimmed
WHERE patient_id IS NOT NULL
QUALIFY row_number() OVER (
    PARTITION BY patient_id, effective_date
    ORDER BY list_transform(
        [created_at, first_name, last_name, dob, gender, city, state, zip_code, insurance_type, blood_group, phone,
         email, expiry_date, is_current], lambda value: coalesce(value, ''))) = 1
