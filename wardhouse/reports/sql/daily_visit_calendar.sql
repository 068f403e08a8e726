WITH daily AS (
    SELECT full_date, kind AS visit_type, is_weekend, count(DISTINCT visit_id) AS visits
    FROM (SELECT *, unnest(['Opd', 'Ipd', 'Emergency', 'Telehealth']) AS kind FROM dim_date)
    LEFT JOIN stg_appointments ON visit_date = full_date AND visit_type = kind
    GROUP BY ALL
)
SELECT *, avg(visits) OVER (PARTITION BY visit_type ORDER BY full_date ROWS 6 PRECEDING) AS avg_7_days,
       (sum(visits) OVER (PARTITION BY visit_type, year(full_date) ORDER BY full_date))::BIGINT AS year_to_date
FROM daily
