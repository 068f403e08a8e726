-- Every source value of the six landing tables on a row of its own.
SELECT table_name, unnest(names) AS column_name, unnest(fields) AS value, generate_subscripts(names, 1) AS place,
       key_value, loaded_at
FROM landing_rows
