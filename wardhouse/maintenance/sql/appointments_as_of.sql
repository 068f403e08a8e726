SELECT * EXCLUDE (cut) FROM merged_visits WHERE cut = '2025-01-06'
