WITH declared (table_name, column_name, tests) AS (VALUES
    ('patients', 'patient_id', ['not_null', 'unique']), ('doctors', 'doctor_id', ['not_null', 'unique']),
    ('departments', 'department_id', ['not_null', 'unique']), ('appointments', 'visit_id', ['not_null', 'unique']),
    ('appointments', 'patient_id', ['not_null']), ('appointments', 'doctor_id', ['not_null']),
    ('appointments', 'status', ['accepted_values']), ('lab_results', 'lab_id', ['not_null', 'unique']),
    ('lab_results', 'is_abnormal', ['accepted_values']), ('billing', 'billing_id', ['not_null', 'unique']),
    ('billing', 'payment_status', ['accepted_values'])
), failures AS (
    FROM failing_test_values
    UNION ALL BY NAME
    SELECT table_name, column_name, 'not_null' AS test_name, 1 AS row_count FROM landing_values WHERE value IS NULL
)
SELECT table_name, column_name, test_name, coalesce(sum(row_count), 0)::BIGINT AS failing_rows,
       count(failing_value) AS failing_values, count(row_count) = 0 AS passed
FROM (SELECT table_name, column_name, unnest(tests) AS test_name FROM declared)
LEFT JOIN failures USING (table_name, column_name, test_name)
GROUP BY ALL
