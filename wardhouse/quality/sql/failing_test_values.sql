SELECT table_name, column_name, if(place = 1, 'unique', 'accepted_values') AS test_name, value AS failing_value,
       count(*) AS row_count, min(loaded_at) AS first_loaded_at
FROM landing_values
WHERE value IS NOT NULL
GROUP BY table_name, column_name, place, value
HAVING (place = 1 AND row_count > 1)
    OR (column_name = 'status' AND value NOT IN ('Completed', 'Cancelled', 'No-Show', 'Pending'))
    OR (column_name = 'is_abnormal' AND value NOT IN ('Y', 'N'))
    OR (column_name = 'payment_status' AND value NOT IN ('Paid', 'Pending', 'Overdue', 'Waived'))
