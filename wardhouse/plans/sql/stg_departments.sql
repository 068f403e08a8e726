SELECT * EXCLUDE (created_at) FROM silver_departments
