WITH monthly AS (
    SELECT department_key, year_month, min(year * 12 + month_num) AS month_no, count(DISTINCT visit_id) AS visits,
           count(DISTINCT patient_id) AS patients, count(DISTINCT visit_id) FILTER (is_completed) AS completed_visits,
           count(DISTINCT visit_id) FILTER (status = 'No-Show') AS no_shows
    FROM fact_visits
    JOIN dim_date USING (date_key)
    GROUP BY ALL
)
SELECT m.department_key,
       (SELECT min(department_name) FROM dim_department WHERE department_key = m.department_key) AS department_name,
       m.year_month, m.visits, m.patients, m.completed_visits, m.no_shows, m.no_shows / m.visits AS no_show_rate,
       if(m.year_month = '2021-01', NULL, m.visits - coalesce(previous.visits, 0)) AS visit_change
FROM monthly m
LEFT JOIN monthly previous
    ON previous.department_key IS NOT DISTINCT FROM m.department_key AND previous.month_no = m.month_no - 1
