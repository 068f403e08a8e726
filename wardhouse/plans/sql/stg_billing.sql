SELECT * EXCLUDE (created_at, _source_file, ingestion_date) FROM typed_billing
