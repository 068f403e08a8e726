SELECT md5(patient_id || effective_date::VARCHAR) AS patient_key, * FROM stg_patients
