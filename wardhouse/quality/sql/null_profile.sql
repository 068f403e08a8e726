SELECT table_name, column_name,
       count(*) FILTER (CASE
           WHEN column_name IN ('experience_years', 'floor', 'duration_minutes') THEN @integer(value) IS NULL
           WHEN column_name IN ('consultation_fee', 'total_amount', 'insurance_covered', 'patient_due')
               THEN @number(value) IS NULL
           ELSE coalesce(value, '') = '' END) AS null_count,
       count(*) AS total_rows, 100 * null_count / total_rows AS null_pct
FROM landing_values
GROUP BY table_name, column_name
HAVING null_count > 0
