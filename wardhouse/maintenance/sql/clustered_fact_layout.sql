WITH facts (fact_name, department, day) AS (
    SELECT 'fact_visits', NULL, visit_date FROM fact_visits
    UNION ALL SELECT 'fact_billing', NULL, billing_date FROM fact_billing
    UNION ALL SELECT 'fact_lab_results', department, test_date FROM fact_lab_results
)
SELECT fact_name, department, year(day)::INT AS fact_year, month(day)::INT AS fact_month, count(*) AS row_count
FROM facts
GROUP BY ALL
