WITH old AS (SELECT DISTINCT visit_id, status FROM merged_visits WHERE cut = '2025-01-03'),
     new AS (SELECT DISTINCT visit_id, status, loaded_at FROM merged_visits WHERE cut = '2025-01-11')
SELECT visit_id, 'inserted' AS change_type, NULL::VARCHAR AS old_status, status AS new_status, loaded_at
FROM new ANTI JOIN old USING (visit_id)
WHERE visit_id IS NOT NULL
UNION ALL
SELECT visit_id, 'updated', lost.status, new.status, loaded_at
FROM (FROM old EXCEPT SELECT visit_id, status FROM new) lost JOIN new USING (visit_id)
