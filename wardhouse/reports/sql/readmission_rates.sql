WITH completed AS (
    FROM stg_appointments WHERE is_completed AND patient_id IS NOT NULL
), stays AS (
    SELECT DISTINCT patient_id, visit_date, department
    FROM completed
    WHERE visit_type = 'Ipd' AND visit_date <= DATE '2024-12-01'
), gaps AS (
    SELECT *, (
        SELECT min(later.visit_date - stays.visit_date)
        FROM completed later
        WHERE later.patient_id = stays.patient_id AND later.visit_type IN ('Ipd', 'Emergency')
          AND later.visit_date - stays.visit_date BETWEEN 1 AND 30) AS gap
    FROM stays
)
SELECT department, year(visit_date)::INT AS stay_year, count(*) AS stays, count(gap) AS readmissions,
       count(gap) / count(*) AS readmission_rate, avg(gap) AS mean_days
FROM gaps
GROUP BY ALL
