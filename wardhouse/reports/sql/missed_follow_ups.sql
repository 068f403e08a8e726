WITH attended AS (
    FROM stg_appointments WHERE is_completed AND patient_id IS NOT NULL AND department IS NOT NULL
), asking AS (
    SELECT DISTINCT visit_id, patient_id, department, visit_date, (
        SELECT min(visit_date)
        FROM attended
        WHERE patient_id = v.patient_id AND department = v.department AND visit_date > v.visit_date) AS next_visit_date
    FROM attended v
    WHERE follow_up_needed AND visit_date <= DATE '2024-12-01'
)
SELECT *, (next_visit_date - visit_date)::INT AS days_to_next
FROM asking
WHERE days_to_next IS NULL OR days_to_next > 30
