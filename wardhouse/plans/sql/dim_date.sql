SELECT strftime(day, '%Y%m%d')::INT AS date_key, day AS full_date, year(day)::INT AS year,
       month(day)::INT AS month_num, strftime(day, '%b') AS month_name, day(day)::INT AS day_of_month,
       strftime(day, '%a') AS day_name, dayofweek(day)::INT AS day_of_week, week(day)::INT AS week_of_year,
       quarter(day)::INT AS quarter_num, 'Q' || quarter(day) AS quarter_name, isodow(day) >= 6 AS is_weekend,
       day(day) = 1 AS is_month_start, day(day + 1) = 1 AS is_month_end, strftime(day, '%Y-%m') AS year_month
FROM (SELECT range::DATE AS day FROM range(DATE '2021-01-01', DATE '2025-01-01', INTERVAL 1 DAY))
