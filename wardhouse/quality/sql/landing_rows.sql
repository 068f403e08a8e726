-- The rows of all six landing tables in one shape: the source columns' names and values as lists.
WITH records (table_name, record, loaded_at) AS (
    SELECT 'patients', to_json(struct_pack(*COLUMNS('^[a-z]'))), _load_timestamp FROM patients
    UNION ALL SELECT 'doctors', to_json(struct_pack(*COLUMNS('^[a-z]'))), _load_timestamp FROM doctors
    UNION ALL SELECT 'departments', to_json(struct_pack(*COLUMNS('^[a-z]'))), _load_timestamp FROM departments
    UNION ALL SELECT 'appointments', to_json(struct_pack(*COLUMNS('^[a-z]'))), _load_timestamp FROM appointments
    UNION ALL SELECT 'lab_results', to_json(struct_pack(*COLUMNS('^[a-z]'))), _load_timestamp FROM lab_results
    UNION ALL SELECT 'billing', to_json(struct_pack(*COLUMNS('^[a-z]'))), _load_timestamp FROM billing
)
SELECT table_name, map_keys(record) AS names, map_values(record) AS fields, fields[1] AS key_value, loaded_at
FROM (SELECT * REPLACE (record::MAP(VARCHAR, VARCHAR) AS record) FROM records)
