WITH priced AS (
    SELECT * REPLACE (
        try_cast(@number(total_amount) AS DECIMAL(12, 2)) AS total_amount,
        try_cast(@number(insurance_covered) AS DECIMAL(12, 2)) AS insurance_covered,
        try_cast(@number(patient_due) AS DECIMAL(12, 2)) AS patient_due)
    FROM billing
    WHERE billing_id IS NOT NULL
), in_cents AS (
    SELECT *, (insurance_covered * 100)::BIGINT AS part, nullif((total_amount * 100)::BIGINT, 0) AS whole FROM priced
)
SELECT billing_id, visit_id, patient_id, @date(billing_date) AS billing_date, @title(visit_type) AS visit_type,
       @title(insurance_type) AS insurance_type, total_amount, insurance_covered, patient_due,
       sign(part) * sign(whole) * ((20000 * abs(part) + abs(whole)) // (2 * abs(whole))) / 100 AS coverage_pct,
       @title(payment_status) AS payment_status, @title(payment_method) AS payment_method,
       coalesce(upper(payment_status) = 'PAID', false) AS is_paid,
       CASE upper(payment_status) WHEN 'OVERDUE' THEN 'High' WHEN 'PENDING' THEN 'Medium' ELSE 'Low' END
           AS collection_risk,
       _load_timestamp AS loaded_at,
       @timestamp(created_at) AS created_at, _source_file, @date(_ingestion_date) AS ingestion_date
FROM in_cents
