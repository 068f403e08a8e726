SELECT md5(billing_id) AS billing_key, md5(b.patient_id || concat(p.effective_date)) AS patient_key,
       md5(visit_id) AS visit_key, strftime(billing_date, '%Y%m%d')::INT AS date_key, billing_id, visit_id,
       b.patient_id, visit_type, b.insurance_type, total_amount, insurance_covered, patient_due, coverage_pct,
       total_amount - insurance_covered AS uncovered_amount, payment_status, payment_method, is_paid,
       collection_risk, is_paid::INT AS paid_flag, billing_date, b.loaded_at
FROM stg_billing b
LEFT JOIN (FROM stg_patients WHERE is_current) p ON p.patient_id = b.patient_id
