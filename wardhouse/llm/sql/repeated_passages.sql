WITH places AS (SELECT doc_id, unnest(words) AS word, generate_subscripts(words, 1) AS place FROM document_words),
windows AS (
    SELECT *, list(word) OVER (PARTITION BY doc_id ORDER BY place ROWS BETWEEN CURRENT ROW AND 12 FOLLOWING) AS run
    FROM places
),
judged AS (SELECT *, len(run) = 13 AND min(doc_id) OVER (PARTITION BY run) < doc_id AS is_repeat FROM windows),
marked AS (SELECT *, bool_or(is_repeat) OVER (PARTITION BY doc_id ORDER BY place ROWS 12 PRECEDING) AS gone FROM judged),
opened AS (SELECT *, gone AND NOT lag(gone, 1, false) OVER (PARTITION BY doc_id ORDER BY place) AS opens FROM marked)
SELECT doc_id, count(word) AS n_words, count(*) FILTER (gone) AS n_removed,
       sha256(coalesce(string_agg(word, ' ' ORDER BY place) FILTER (NOT gone), '')) AS kept_sha256,
       CAST(count(*) FILTER (opens) AS INT) AS n_repeats
FROM documents
LEFT JOIN opened USING (doc_id)
GROUP BY doc_id
