SELECT * EXCLUDE (cut) FROM merged_visits WHERE cut = 'infinity'
