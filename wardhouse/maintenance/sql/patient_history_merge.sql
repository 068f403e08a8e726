WITH pooled AS (
    SELECT patient_id, effective_date, city, state, zip_code, insurance_type, loaded_at, NULL AS feed_seq
    FROM stg_patients
    UNION ALL
    SELECT patient_id, @date(effective_date), @title(city), upper(state), zip_code, @title(insurance_type),
           _load_timestamp, feed_seq
    FROM patient_feed
), daily AS (
    SELECT *, [city, state, zip_code, insurance_type] AS tracked
    FROM pooled
    WHERE patient_id IS NOT NULL AND effective_date IS NOT NULL
    QUALIFY row_number() OVER (
        PARTITION BY patient_id, effective_date
        ORDER BY feed_seq IS NULL, loaded_at DESC, feed_seq DESC, city NULLS FIRST, state NULLS FIRST,
                 zip_code NULLS FIRST, insurance_type NULLS FIRST) = 1
), versions AS (
    FROM daily QUALIFY tracked IS DISTINCT FROM lag(tracked) OVER (PARTITION BY patient_id ORDER BY effective_date)
)
SELECT md5(patient_id || effective_date::VARCHAR) AS patient_key, patient_id, city, state, zip_code, insurance_type,
       effective_date, coalesce(lead(effective_date) OVER in_order - 1, DATE '9999-12-31') AS expiry_date,
       lead(effective_date) OVER in_order IS NULL AS is_current
FROM versions
WINDOW in_order AS (PARTITION BY patient_id ORDER BY effective_date)
