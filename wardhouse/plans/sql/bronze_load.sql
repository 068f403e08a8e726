WITH per_table AS (
    SELECT upper(name) AS table_name, count(DISTINCT file_name) AS file_count,
           count(*) FILTER (line_no <> 1 AND reason IS NULL) AS rows_loaded, count(reason) AS rows_rejected
    FROM unnest(['patients', 'doctors', 'departments', 'appointments', 'lab_results', 'billing']) tables (name)
    LEFT JOIN delivered_lines ON target_table = name
    GROUP BY name
)
FROM per_table
UNION ALL SELECT 'TOTAL', sum(COLUMNS(* EXCLUDE table_name))::BIGINT FROM per_table
