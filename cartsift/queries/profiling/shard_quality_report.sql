-- uses: first_export as users, judged
SELECT shard, count(*) AS row_count,
       row_count - count(DISTINCT user_row) AS duplicate_rows,
       count(*) FILTER (NOT is_complete) AS incomplete_rows,
       count(DISTINCT user_row) FILTER (is_clean) AS clean_rows,
       clean_rows / row_count AS clean_ratio
FROM judged GROUP BY shard
