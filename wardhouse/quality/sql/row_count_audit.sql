SELECT coalesce(upper(table_name), 'TOTAL') AS table_name, count(loaded_at) AS row_count
FROM landing_tables
LEFT JOIN landing_rows USING (table_name)
GROUP BY ROLLUP (landing_tables.table_name)
