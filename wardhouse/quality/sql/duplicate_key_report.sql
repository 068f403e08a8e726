WITH repeated AS (
    SELECT table_name, key_value, count(*) AS copies, count(DISTINCT fields) AS variants,
           count(DISTINCT loaded_at) AS load_count
    FROM landing_rows
    WHERE key_value IS NOT NULL
    GROUP BY ALL
    HAVING copies > 1
), differing AS (
    SELECT table_name, key_value, column_name, place FROM landing_values GROUP BY ALL HAVING count(DISTINCT [value]) > 1
)
SELECT table_name, key_value, copies, variants,
       coalesce(string_agg(column_name, ',' ORDER BY place), '') AS differing_columns, load_count
FROM repeated
LEFT JOIN differing USING (table_name, key_value)
GROUP BY ALL
