WITH visits AS (
    SELECT visit_id, min(visit_date) AS visit_date, list_distinct(list(patient_id)) AS patient_ids
    FROM stg_appointments
    GROUP BY visit_id
), issues AS (
    SELECT billing_id, unnest([
        if(total_amount IS NULL OR insurance_covered IS NULL OR patient_due IS NULL, 'amount_missing', NULL),
        if(insurance_covered + patient_due <> total_amount, 'amount_mismatch', NULL),
        if(patient_ids IS NULL, 'unknown_visit', NULL),
        if(len(patient_ids) > 0 AND NOT list_contains(patient_ids, patient_id), 'patient_mismatch', NULL),
        if(billing_date < visit_date, 'billed_before_visit', NULL)]) AS issue
    FROM stg_billing
    LEFT JOIN visits USING (visit_id)
)
SELECT DISTINCT * FROM issues WHERE issue IS NOT NULL
