WITH profiles AS (
    SELECT patient_id, age_group, insurance_type
    FROM stg_patients
    QUALIFY row_number() OVER (
        PARTITION BY patient_id
        ORDER BY is_current DESC, effective_date DESC, loaded_at DESC, age_group, insurance_type) = 1
), attendance AS (
    SELECT patient_id, count(DISTINCT visit_id) AS visits,
           count(DISTINCT visit_id) FILTER (status = 'No-Show') AS no_shows,
           max(visit_date) FILTER (is_completed) AS last_visit_date
    FROM stg_appointments
    GROUP BY ALL
), tests AS (
    SELECT patient_id, count(DISTINCT lab_id) AS lab_count, count(DISTINCT lab_id) FILTER (is_abnormal) AS abnormal
    FROM stg_lab_results
    GROUP BY ALL
), charges AS (
    SELECT patient_id, sum(amount) AS billed
    FROM (SELECT patient_id, billing_id, max(total_amount) AS amount FROM stg_billing GROUP BY ALL)
    GROUP BY ALL
)
SELECT profiles.*, coalesce(visits, 0) AS visits, coalesce(no_shows, 0) AS no_shows, last_visit_date,
       coalesce(lab_count, 0) AS lab_count, coalesce(abnormal, 0) AS abnormal_count,
       coalesce(billed, 0)::DECIMAL(22, 2) AS billed
FROM profiles
LEFT JOIN attendance USING (patient_id)
LEFT JOIN tests USING (patient_id)
LEFT JOIN charges USING (patient_id)
