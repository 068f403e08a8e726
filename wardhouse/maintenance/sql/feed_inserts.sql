SELECT feed_seq, visit_id, patient_id, doctor_id, @title(department) AS department, day AS visit_date,
       year(day)::INT AS visit_year, month(day)::INT AS visit_month, 'Q' || quarter(day) AS visit_quarter,
       @title(visit_type) AS visit_type, upper(diagnosis_code) AS diagnosis_code, @title(status) AS status,
       coalesce(upper(status) = 'COMPLETED', false) AS is_completed,
       try_cast(try_cast(@number(duration_minutes) AS DECIMAL(18, 0)) AS INT) AS duration_minutes,
       @flag(follow_up_needed) AS follow_up_needed, _load_timestamp AS loaded_at
FROM (SELECT *, @date(visit_date) AS day FROM appointment_feed)
WHERE change_action = 'INSERT'
