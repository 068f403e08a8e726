WITH keys (model_name, keys) AS (
    SELECT 'stg_patients', list(patient_id) FROM stg_patients
    UNION ALL SELECT 'stg_doctors', list(doctor_id) FROM stg_doctors
    UNION ALL SELECT 'stg_departments', list(department_id) FROM stg_departments
    UNION ALL SELECT 'stg_appointments', list(visit_id) FROM stg_appointments
    UNION ALL SELECT 'stg_lab_results', list(lab_id) FROM stg_lab_results
    UNION ALL SELECT 'stg_billing', list(billing_id) FROM stg_billing
    UNION ALL SELECT 'dim_patient', list(patient_key) FROM dim_patient
    UNION ALL SELECT 'dim_doctor', list(doctor_key) FROM dim_doctor
    UNION ALL SELECT 'dim_department', list(department_key) FROM dim_department
    UNION ALL SELECT 'dim_date', list(date_key::VARCHAR) FROM dim_date
    UNION ALL SELECT 'fact_visits', list(visit_key) FROM fact_visits
    UNION ALL SELECT 'fact_billing', list(billing_key) FROM fact_billing
    UNION ALL SELECT 'fact_lab_results', list(lab_key) FROM fact_lab_results
)
SELECT model_name, if(model_name LIKE 'stg%', 'staging', 'marts') AS layer, coalesce(len(keys), 0) AS row_count,
       coalesce(list_unique(keys), 0)::BIGINT AS distinct_keys,
       coalesce(len(keys) - list_count(keys), 0) AS null_keys
FROM keys
