SELECT visit_year, visit_quarter, count(*) AS total_visits, avg(duration_minutes) AS avg_duration
FROM fact_visits
GROUP BY ALL
ORDER BY ALL
