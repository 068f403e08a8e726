WITH declared AS (
    SELECT 'patients' AS target_table, column_name FROM (DESCRIBE patients)
    UNION ALL SELECT 'doctors', column_name FROM (DESCRIBE doctors)
    UNION ALL SELECT 'departments', column_name FROM (DESCRIBE departments)
    UNION ALL SELECT 'appointments', column_name FROM (DESCRIBE appointments)
    UNION ALL SELECT 'lab_results', column_name FROM (DESCRIBE lab_results)
    UNION ALL SELECT 'billing', column_name FROM (DESCRIBE billing)
), expected AS (
    SELECT target_table, list(column_name) AS names FROM declared WHERE column_name[1] <> '_' GROUP BY target_table
), files AS (
    SELECT file_name, target_table, header, count(*) FILTER (line_no <> 1) AS data_lines
    FROM delivered_lines
    GROUP BY ALL
)
SELECT file_name, target_table, data_lines,
       concat(array_to_string(list_filter(names, lambda name: name NOT IN header), ',')) AS missing_columns,
       concat(array_to_string(
           list_filter(header, lambda name, place: name NOT IN names OR list_position(header, name) < place), ','
       )) AS dropped_fields,
       list_filter(header, lambda name, place: name IN names AND list_position(header, name) = place)
           <> list_filter(names, lambda name: name IN header) AS is_reordered
FROM files
JOIN expected USING (target_table)
WHERE header <> names
