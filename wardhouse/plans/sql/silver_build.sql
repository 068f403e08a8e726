SELECT 'PATIENTS' AS table_name, count(*) AS row_count, count(age) AS first_filled, count(dob) AS second_filled
FROM silver_patients
UNION ALL SELECT 'DOCTORS', count(*), count(hire_date), count(consultation_fee) FROM silver_doctors_strict
UNION ALL SELECT 'DEPARTMENTS', count(*), count(floor), count(floor) FROM silver_departments
UNION ALL SELECT 'APPOINTMENTS', count(*), count(visit_date), count(visit_quarter) FROM silver_appointments_strict
UNION ALL SELECT 'LAB_RESULTS', count(*), count(test_date), count(is_abnormal_flag) FROM silver_lab_results
UNION ALL SELECT 'BILLING', count(*), count(total_amount), count(coverage_pct) FROM silver_billing_strict
