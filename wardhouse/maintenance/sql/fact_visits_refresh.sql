SELECT md5(visit_id) AS visit_key, md5(v.patient_id || concat(p.effective_date)) AS patient_key,
       md5(v.doctor_id) AS doctor_key, md5(department_id) AS department_key,
       strftime(visit_date, '%Y%m%d')::INT AS date_key, visit_id, v.patient_id, v.doctor_id, diagnosis_code,
       diagnosis_desc, visit_type, status, duration_minutes, is_completed, follow_up_needed,
       is_completed::INT AS completed_flag, follow_up_needed::INT AS followup_flag, visit_date, visit_year,
       visit_month, visit_quarter, visit_day_name, v.loaded_at
FROM appointments_merge v
LEFT JOIN (FROM stg_patients WHERE is_current) p ON p.patient_id = v.patient_id
LEFT JOIN stg_doctors d ON d.doctor_id = v.doctor_id
LEFT JOIN stg_departments ON upper(department_name) = upper(v.department)
