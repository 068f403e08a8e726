SELECT * EXCLUDE (_source_file, ingestion_date) FROM silver_patients
