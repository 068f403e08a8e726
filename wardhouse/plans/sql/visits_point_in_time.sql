SELECT visit_id, v.patient_id, visit_date, patient_key, effective_date, insurance_type, state
FROM (SELECT *, row_number() OVER () AS visit_row FROM stg_appointments) v
LEFT JOIN dim_patient p
    ON p.patient_id = v.patient_id AND visit_date BETWEEN effective_date AND coalesce(expiry_date, DATE '9999-12-31')
QUALIFY row_number() OVER (
    PARTITION BY visit_row
    ORDER BY effective_date DESC, p.loaded_at DESC, insurance_type NULLS FIRST, state NULLS FIRST) = 1
