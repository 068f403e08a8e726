-- Every delivered line with its unquoted fields, its file's header and, for a bad data line, the reason.
WITH split AS (
    SELECT *, CASE WHEN regexp_full_match(line_text || ',', '(("([^"]|"")*"|[^",][^,]*|),)*') THEN list_transform(
        regexp_extract_all(line_text || ',', '("(?:[^"]|"")*"|[^",][^,]*|),', 1),
        lambda field: trim(if(field LIKE '"%', replace(field[2:-2], '""', '"'), field), ' ')) END AS fields
    FROM source_lines
)
SELECT line.*, list_transform(head.fields, lambda name: lower(name)) AS header,
       CASE WHEN line.line_no = 1 THEN NULL WHEN head.fields IS NULL THEN 'no_header'
            WHEN line.fields IS NULL THEN 'bad_quote' WHEN len(line.fields) <> len(head.fields) THEN 'field_count'
       END AS reason
FROM split line
LEFT JOIN (FROM split WHERE line_no = 1) head USING (file_name)
