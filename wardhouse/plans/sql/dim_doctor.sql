SELECT md5(doctor_id) AS doctor_key, * FROM stg_doctors
