WITH typed (table_name, column_name, kind) AS (VALUES
    ('patients', 'dob', 'date'), ('patients', 'effective_date', 'date'), ('patients', 'expiry_date', 'date'),
    ('patients', 'created_at', 'time'), ('doctors', 'hire_date', 'date'), ('doctors', 'experience_years', 'int'),
    ('doctors', 'consultation_fee', 'small'), ('doctors', 'created_at', 'time'), ('departments', 'floor', 'int'),
    ('appointments', 'visit_date', 'date'), ('appointments', 'duration_minutes', 'int'),
    ('appointments', 'created_at', 'time'), ('lab_results', 'test_date', 'date'),
    ('lab_results', 'result_value', 'small'), ('billing', 'billing_date', 'date'),
    ('billing', 'total_amount', 'money'), ('billing', 'insurance_covered', 'money'),
    ('billing', 'patient_due', 'money')
), outcomes AS (
    SELECT table_name, column_name, value, count(key_value) AS n, CASE kind
        WHEN 'date' THEN @date(value) IS NOT NULL
        WHEN 'time' THEN @timestamp(value) IS NOT NULL
        WHEN 'int' THEN try_cast(try_cast(@number(value) AS DECIMAL(18, 0)) AS INT) IS NOT NULL
        WHEN 'small' THEN try_cast(@number(value) AS DECIMAL(10, 2)) IS NOT NULL
        ELSE try_cast(@number(value) AS DECIMAL(12, 2)) IS NOT NULL END AS parsed
    FROM typed
    LEFT JOIN (FROM landing_values WHERE key_value IS NOT NULL) USING (table_name, column_name)
    GROUP BY ALL
)
SELECT table_name, column_name, sum(if(value IS NULL, n, 0))::BIGINT AS null_rows,
       sum(if(parsed, n, 0))::BIGINT AS parsed_rows,
       sum(if(value IS NOT NULL AND NOT parsed, n, 0))::BIGINT AS failed_rows,
       first(value ORDER BY n DESC, value) FILTER (value IS NOT NULL AND NOT parsed) AS top_failure
FROM outcomes
GROUP BY ALL
