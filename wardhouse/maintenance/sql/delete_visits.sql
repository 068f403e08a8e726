FROM fact_visits WHERE (visit_year = 2021 AND visit_month = 1) IS NOT TRUE
