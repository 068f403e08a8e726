WITH members (dimension_name, join_value) AS (
    SELECT 'dim_patient', patient_id FROM stg_patients WHERE is_current
    UNION ALL SELECT 'dim_doctor', doctor_id FROM stg_doctors
    UNION ALL SELECT 'dim_department', upper(department_name) FROM stg_departments
), pointers (fact_name, dimension_name, join_value) AS (
    SELECT 'fact_visits', 'dim_patient', patient_id FROM stg_appointments
    UNION ALL SELECT 'fact_visits', 'dim_doctor', doctor_id FROM stg_appointments
    UNION ALL SELECT 'fact_visits', 'dim_department', upper(department) FROM stg_appointments
    UNION ALL SELECT 'fact_billing', 'dim_patient', patient_id FROM stg_billing
    UNION ALL SELECT 'fact_lab_results', 'dim_patient', patient_id FROM stg_lab_results
)
SELECT fact_name, dimension_name, join_value, count(DISTINCT member_no) AS dimension_rows,
       count(DISTINCT row_no) AS source_rows, count(*) - count(DISTINCT row_no) AS extra_rows
FROM (SELECT *, row_number() OVER () AS row_no FROM pointers)
JOIN (SELECT *, row_number() OVER () AS member_no FROM members) USING (dimension_name, join_value)
GROUP BY fact_name, dimension_name, join_value
HAVING extra_rows > 0
