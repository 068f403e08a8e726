SELECT lab_id, visit_id, patient_id, @title(department) AS department, @title(test_name) AS test_name,
       @date(test_date) AS test_date, result_value,
       try_cast(@number(result_value) AS DECIMAL(10, 2)) AS result_value_num,
       if(result_value_num IS NULL, 'TEXT', 'NUMERIC') AS result_type, unit, normal_range,
       @flag(is_abnormal) AS is_abnormal, @flag(is_abnormal)::INT AS is_abnormal_flag, reviewed_by,
       _load_timestamp AS loaded_at,
       @timestamp(created_at) AS created_at, _source_file, @date(_ingestion_date) AS ingestion_date
FROM lab_results
WHERE lab_id IS NOT NULL
