-- The visits merged with the feed rows loaded before each of several cut-offs.
WITH cuts (cut) AS (
    SELECT unnest(['2025-01-01', '2025-01-03', '2025-01-06', '2025-01-11', 'infinity']::TIMESTAMP[])
), changes AS (
    FROM cuts JOIN feed_inserts ON loaded_at < cut
), last_changes AS (
    FROM changes QUALIFY row_number() OVER (PARTITION BY cut, visit_id ORDER BY loaded_at DESC, feed_seq DESC) = 1
), inserted AS (
    SELECT * EXCLUDE (feed_seq)
    FROM changes
    ANTI JOIN stg_appointments USING (visit_id)
    QUALIFY visit_id IS NULL OR row_number() OVER (PARTITION BY cut, visit_id ORDER BY loaded_at, feed_seq) = 1
)
SELECT v.* REPLACE (
    if(c.feed_seq IS NULL, v.status, c.status) AS status,
    coalesce(c.is_completed, v.is_completed) AS is_completed,
    coalesce(c.loaded_at, v.loaded_at) AS loaded_at)
FROM (FROM stg_appointments, cuts UNION ALL BY NAME FROM inserted) v
LEFT JOIN last_changes c ON c.cut = v.cut AND c.visit_id = v.visit_id
