WITH dated AS (
    SELECT table_name, loaded_at, fields[list_position(names, CASE table_name
        WHEN 'patients' THEN 'effective_date' WHEN 'appointments' THEN 'visit_date'
        WHEN 'lab_results' THEN 'test_date' WHEN 'billing' THEN 'billing_date' END)] AS day
    FROM landing_rows
)
SELECT table_name, max(loaded_at) AS last_loaded_at,
       epoch(TIMESTAMP '2024-12-31 12:00:00' - max(loaded_at)) / 3600 AS age_hours,
       count(lag) AS dated_rows, count(*) FILTER (lag > 1) AS late_rows, count(*) FILTER (lag > 30) AS very_late_rows
FROM landing_tables
LEFT JOIN (SELECT *, loaded_at::DATE - @date(day) AS lag FROM dated) USING (table_name)
GROUP BY ALL
