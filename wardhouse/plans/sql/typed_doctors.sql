SELECT doctor_id, @title(first_name) AS first_name, @title(last_name) AS last_name,
       @title(first_name) || ' ' || @title(last_name) AS full_name,
       @title(specialization) AS specialization, @title(department) AS department,
       upper(qualification) AS qualification, @date(hire_date) AS hire_date,
       try_cast(try_cast(@number(experience_years) AS DECIMAL(18, 0)) AS INT) AS experience_years,
       try_cast(@number(consultation_fee) AS DECIMAL(10, 2)) AS consultation_fee,
       @flag(is_active) AS is_active, @timestamp(created_at) AS created_at, _load_timestamp AS loaded_at,
       _source_file, @date(_ingestion_date) AS ingestion_date
FROM doctors
WHERE doctor_id IS NOT NULL
