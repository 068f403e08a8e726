WITH places AS (SELECT doc_id, unnest(words) AS word, generate_subscripts(words, 1) AS place FROM document_words),
windows AS (
    SELECT *, list(word) OVER (PARTITION BY doc_id ORDER BY place ROWS BETWEEN CURRENT ROW AND 2 FOLLOWING) AS run
    FROM places
),
judged AS (SELECT *, count(*) OVER (PARTITION BY doc_id, run) > 1 AS is_repeat FROM windows),
marked AS (SELECT doc_id, bool_or(is_repeat) OVER (PARTITION BY doc_id ORDER BY place ROWS 2 PRECEDING) AS inside FROM judged),
all_lines AS (SELECT doc_id, unnest(string_split(text, chr(10))) AS line FROM document_words),
line_copies AS (
    SELECT doc_id, len(regexp_extract_all(line, '[^\x20\x09-\x0D]+')) AS line_words, count(*) AS copies
    FROM all_lines
    GROUP BY doc_id, line
    HAVING line_words > 0
),
line_counts AS (
    SELECT doc_id, coalesce(sum(copies), 0) AS n_lines, CAST(coalesce(sum(copies - 1), 0) AS BIGINT) AS n_dup_lines,
           coalesce(sum((copies - 1) * line_words), 0) AS n_dup_line_words
    FROM documents LEFT JOIN line_copies USING (doc_id)
    GROUP BY doc_id
),
measured AS (
    SELECT line_counts.*, len(words) AS n_words,
           length(regexp_replace(text, '[\x20\x09-\x0D]', '', 'g')) AS word_chars,
           length(regexp_replace(text, '[^#*$%&|<>]', '', 'g')) AS n_symbols,
           length(regexp_replace(text, '[^[:punct:]0-9]', '', 'g')) AS n_non_letters,
           length(regexp_replace(text, '[^A-Z]', '', 'g')) AS n_capitals,
           (SELECT count(*) FROM marked WHERE marked.doc_id = line_counts.doc_id AND inside) AS n_repeat_words
    FROM document_words JOIN line_counts USING (doc_id)
),
ledger AS (
    SELECT *, CAST(list_sum(list_transform([
        n_words < 50, 2 * n_repeat_words > n_words, word_chars < 2 * n_words, word_chars > 15 * n_words,
        10 * n_symbols > n_words, 10 * n_non_letters > 3 * word_chars, 10 * n_capitals > 4 * word_chars,
        n_dup_lines > 2 AND 10 * n_dup_lines > 3 * n_lines AND 5 * n_dup_line_words > n_words, n_words > 100000
    ], lambda failed, place: if(failed, 1 << (place - 1), 0))) AS BIGINT) AS failed_rules
    FROM measured
)
SELECT doc_id, n_words, word_chars, n_symbols, n_dup_lines, n_repeat_words,
       n_words < 50 OR 100 * n_repeat_words > 50 * n_words AS base_failed, failed_rules % 256 = 0 AS kept, failed_rules
FROM ledger
