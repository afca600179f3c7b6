-- uses: first_export as users, judged
WITH left_over AS (
    SELECT [count(*), count(DISTINCT user_row), count(DISTINCT user_row) FILTER (is_complete),
            count(DISTINCT user_row) FILTER (is_clean)] AS sizes
    FROM judged
)
SELECT stage_no, stage, sizes[stage_no] AS rows_in, sizes[stage_no + 1] AS rows_out, rows_in - rows_out AS removed,
       removed / greatest(rows_in, 1) AS removed_ratio, format('{:,}', removed) AS removed_text
FROM left_over, (VALUES (1, 'duplicates'), (2, 'incomplete'), (3, 'outliers')) stages (stage_no, stage)
