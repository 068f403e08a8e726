SELECT version_no, committed_at::TIMESTAMP AS committed_at, count(cut) AS row_count,
       count(*) FILTER (is_completed) AS completed_rows, version_no > 1 AS retained
FROM (VALUES (1, '2025-01-01'), (2, '2025-01-03'), (3, '2025-01-06'), (4, '2025-01-11')) v (version_no, committed_at)
LEFT JOIN merged_visits ON cut = committed_at::TIMESTAMP
GROUP BY ALL
