SELECT * EXCLUDE (_source_file, ingestion_date) FROM typed_doctors
