WITH periods AS (
    SELECT DISTINCT patient_id, effective_date AS first_day, coalesce(expiry_date, DATE '9999-12-31') AS last_day
    FROM stg_patients
    WHERE effective_date IS NOT NULL
), sound AS (
    SELECT patient_id, first_day - max(last_day) OVER (
        PARTITION BY patient_id ORDER BY first_day, last_day ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING
    ) AS distance
    FROM periods
    WHERE first_day <= last_day
), counted AS (
    SELECT patient_id, count(*) FILTER (is_current) AS current_rows,
           (SELECT count(*) FROM periods WHERE patient_id = p.patient_id AND last_day < first_day) AS reversed_periods,
           (SELECT count(*) FROM sound WHERE patient_id = p.patient_id AND distance <= 0) AS overlap_count,
           (SELECT count(*) FROM sound WHERE patient_id = p.patient_id AND distance > 1) AS gap_count
    FROM stg_patients p
    GROUP BY patient_id
)
FROM counted WHERE current_rows <> 1 OR reversed_periods + overlap_count + gap_count > 0
