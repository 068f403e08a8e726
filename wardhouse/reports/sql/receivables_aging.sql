WITH latest AS (
    SELECT *, DATE '2024-12-31' - billing_date AS age
    FROM stg_billing
    QUALIFY row_number() OVER (
        PARTITION BY billing_id ORDER BY loaded_at DESC, payment_status, patient_due, billing_date, insurance_type) = 1
)
SELECT insurance_type, collection_risk,
       CASE WHEN age IS NULL THEN 'undated' WHEN age < 0 THEN 'future' WHEN age <= 30 THEN '0-30'
            WHEN age <= 60 THEN '31-60' WHEN age <= 90 THEN '61-90' ELSE '91+' END AS age_bucket,
       count(*) AS bills, sum(patient_due)::DECIMAL(22, 2) AS amount_due, max(age)::INT AS oldest_days
FROM latest
WHERE collection_risk IN ('High', 'Medium') AND patient_due > 0
GROUP BY ALL
