SELECT * EXCLUDE (_source_file, ingestion_date)
         REPLACE (if(duration_minutes BETWEEN 1 AND 480, duration_minutes, NULL) AS duration_minutes),
       day(visit_date)::INT AS visit_day, _source_file, ingestion_date
FROM typed_appointments
