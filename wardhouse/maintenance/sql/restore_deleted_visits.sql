SELECT unnest(['before_delete', 'after_recovery']) AS stage, count(*) AS row_count,
       count(DISTINCT visit_id) AS visit_count, coalesce(sum(duration_minutes), 0)::BIGINT AS total_minutes
FROM fact_visits
UNION ALL
SELECT 'after_delete', count(*), count(DISTINCT visit_id), coalesce(sum(duration_minutes), 0)::BIGINT
FROM delete_visits
