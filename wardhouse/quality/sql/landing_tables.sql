SELECT unnest(['patients', 'doctors', 'departments', 'appointments', 'lab_results', 'billing']) AS table_name
