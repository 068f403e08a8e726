WITH judged AS (
    SELECT test_name, is_abnormal, replace(normal_range, ' ', '') AS bounds, CASE
        WHEN regexp_full_match(bounds, '<\d+(\.\d+)?') THEN result_value_num >= bounds[2:]::DECIMAL(38, 18)
        WHEN regexp_full_match(bounds, '\d+(\.\d+)?-\d+(\.\d+)?') THEN result_value_num NOT BETWEEN
            split_part(bounds, '-', 1)::DECIMAL(38, 18) AND split_part(bounds, '-', 2)::DECIMAL(38, 18)
    END AS outside
    FROM stg_lab_results
)
SELECT test_name, count(*) AS total_rows, count(outside) AS checkable_rows,
       count(*) FILTER (outside AND NOT is_abnormal) AS missed_flags,
       count(*) FILTER (is_abnormal AND NOT outside) AS false_flags
FROM judged
GROUP BY test_name
