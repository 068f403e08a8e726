SELECT department_id, @title(department_name) AS department_name,
       try_cast(try_cast(@number(floor) AS DECIMAL(18, 0)) AS INT) AS floor,
       @title(building) AS building, head_doctor_id, _load_timestamp AS loaded_at,
       @date(created_at) AS created_at
FROM departments
WHERE department_id IS NOT NULL
