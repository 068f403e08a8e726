WITH typed AS (
    SELECT * REPLACE (@title(first_name) AS first_name, @title(last_name) AS last_name, @date(dob) AS dob)
    FROM patients
    WHERE patient_id IS NOT NULL
)
SELECT patient_id, first_name, last_name, first_name || ' ' || last_name AS full_name, dob,
       (2024 - year(dob))::INT AS age,
       CASE WHEN age < 18 THEN 'Pediatric' WHEN age < 40 THEN 'Young Adult' WHEN age < 60 THEN 'Middle Aged'
            WHEN age < 80 THEN 'Senior' ELSE 'Elderly' END AS age_group,
       if(upper(gender) IN ('M', 'F', 'O'), upper(gender), 'U') AS gender,
       @title(city) AS city, upper(state) AS state, zip_code, @title(insurance_type) AS insurance_type,
       upper(blood_group) AS blood_group, lower(email) AS email, phone,
       @date(effective_date) AS effective_date, @date(expiry_date) AS expiry_date, @flag(is_current) AS is_current,
       @timestamp(created_at) AS created_at, _load_timestamp AS loaded_at,
       _source_file, @date(_ingestion_date) AS ingestion_date
FROM typed
