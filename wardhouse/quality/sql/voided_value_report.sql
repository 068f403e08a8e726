WITH checked (table_name, column_name, value, is_plausible) AS (
    SELECT 'doctors', 'experience_years', experience_years, experience_years >= 0 FROM stg_doctors
    UNION ALL SELECT 'doctors', 'consultation_fee', consultation_fee, consultation_fee > 0 FROM stg_doctors
    UNION ALL SELECT 'appointments', 'duration_minutes', duration_minutes, duration_minutes BETWEEN 1 AND 480
              FROM stg_appointments
    UNION ALL SELECT 'billing', 'total_amount', total_amount, total_amount > 0 FROM stg_billing
    UNION ALL SELECT 'billing', 'insurance_covered', insurance_covered, insurance_covered >= 0 FROM stg_billing
    UNION ALL SELECT 'billing', 'patient_due', patient_due, patient_due >= 0 FROM stg_billing
)
SELECT table_name, column_name, count(value) AS checked_values, count(*) FILTER (NOT is_plausible) AS voided_values,
       (min(value) FILTER (NOT is_plausible))::DECIMAL(12, 2) AS least_voided,
       (max(value) FILTER (NOT is_plausible))::DECIMAL(12, 2) AS greatest_voided
FROM checked
GROUP BY table_name, column_name
HAVING voided_values > 0
