WITH staff AS (
    FROM stg_doctors QUALIFY row_number() OVER (PARTITION BY doctor_id ORDER BY loaded_at DESC, department) = 1
)
SELECT doctor_id, staff.department, count(DISTINCT visit_id) AS visits, count(DISTINCT patient_id) AS patients,
       count(DISTINCT visit_id) FILTER (is_completed) / nullif(visits, 0) AS completion_rate,
       median(duration_minutes) FILTER (is_completed AND duration_minutes BETWEEN 1 AND 480) AS median_minutes,
       (rank() OVER (PARTITION BY staff.department ORDER BY visits DESC))::INT AS department_rank
FROM staff
LEFT JOIN stg_appointments USING (doctor_id)
GROUP BY doctor_id, staff.department
