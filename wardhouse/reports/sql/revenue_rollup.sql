SELECT bit_count(grouping(billing_year, insurance_type, visit_type))::INT AS rollup_level, billing_year,
       insurance_type, visit_type, count(*) AS bill_rows,
       coalesce(sum(total_amount), 0)::DECIMAL(22, 2) AS billed,
       coalesce(sum(insurance_covered), 0)::DECIMAL(22, 2) AS covered,
       coalesce(sum(patient_due), 0)::DECIMAL(22, 2) AS due,
       coalesce(sum(total_amount) FILTER (is_paid), 0)::DECIMAL(22, 2) AS paid,
       covered::DOUBLE / nullif(billed, 0)::DOUBLE AS coverage_share
FROM (SELECT *, year(billing_date)::INT AS billing_year FROM stg_billing)
GROUP BY ROLLUP (billing_year, insurance_type, visit_type)
