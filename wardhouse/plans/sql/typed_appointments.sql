SELECT visit_id, patient_id, doctor_id, @title(department) AS department, day AS visit_date,
       year(day)::INT AS visit_year, month(day)::INT AS visit_month, 'Q' || quarter(day) AS visit_quarter,
       strftime(day, '%a') AS visit_day_name, @title(visit_type) AS visit_type,
       upper(diagnosis_code) AS diagnosis_code, @title(diagnosis_desc) AS diagnosis_desc, @title(status) AS status,
       coalesce(upper(status) = 'COMPLETED', false) AS is_completed,
       try_cast(try_cast(@number(duration_minutes) AS DECIMAL(18, 0)) AS INT) AS duration_minutes,
       @flag(follow_up_needed) AS follow_up_needed, @timestamp(created_at) AS created_at,
       _load_timestamp AS loaded_at,
       _source_file, @date(_ingestion_date) AS ingestion_date
FROM (SELECT *, @date(visit_date) AS day FROM appointments)
WHERE visit_id IS NOT NULL
