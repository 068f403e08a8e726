FROM dim_doctor
QUALIFY row_number() OVER (
    PARTITION BY doctor_id
    ORDER BY loaded_at DESC, created_at DESC NULLS LAST, first_name NULLS FIRST, last_name NULLS FIRST,
             specialization NULLS FIRST, department NULLS FIRST, qualification NULLS FIRST, hire_date NULLS FIRST,
             experience_years NULLS FIRST, consultation_fee NULLS FIRST, is_active) = 1
