WITH visits AS (
    SELECT visit_id, min(visit_date) AS visit_date, bool_or(is_completed) AS is_completed
    FROM stg_appointments
    GROUP BY ALL
), bills AS (
    SELECT visit_id, billing_id, max(total_amount) AS amount, min(billing_date) AS billing_date
    FROM stg_billing
    GROUP BY ALL
)
SELECT *, (SELECT count(DISTINCT lab_id) FROM stg_lab_results WHERE visit_id = v.visit_id) AS lab_count,
       (SELECT count(DISTINCT lab_id) FROM stg_lab_results WHERE visit_id = v.visit_id AND is_abnormal)
           AS abnormal_count,
       (SELECT count(*) FROM bills WHERE visit_id = v.visit_id) AS bill_count,
       coalesce((SELECT sum(amount) FROM bills WHERE visit_id = v.visit_id), 0)::DECIMAL(22, 2) AS billed,
       ((SELECT min(billing_date) FROM bills WHERE visit_id = v.visit_id) - visit_date)::INT AS days_to_bill
FROM visits v
