SELECT md5(lab_id) AS lab_key, md5(l.patient_id || concat(p.effective_date)) AS patient_key,
       md5(visit_id) AS visit_key, strftime(test_date, '%Y%m%d')::INT AS date_key, l.*
FROM stg_lab_results l
LEFT JOIN (FROM stg_patients WHERE is_current) p ON p.patient_id = l.patient_id
