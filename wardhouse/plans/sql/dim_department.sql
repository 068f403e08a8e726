SELECT md5(department_id) AS department_key, * EXCLUDE (head_doctor_id) FROM stg_departments
