WITH frequencies AS (
    SELECT visit_year, age_group, gender, diagnosis_code, count(DISTINCT visit_id) AS visits
    FROM fact_visits
    JOIN dim_patient USING (patient_key)
    WHERE is_completed AND visit_year IS NOT NULL AND diagnosis_code IS NOT NULL
    GROUP BY ALL
)
SELECT visit_year, age_group, gender,
       (row_number() OVER (PARTITION BY visit_year, age_group, gender ORDER BY visits DESC, diagnosis_code))::INT
           AS diagnosis_rank,
       diagnosis_code, visits
FROM frequencies
QUALIFY diagnosis_rank <= 5
