SELECT coalesce(sum(copies), 0)::BIGINT AS rows_before, count(*) AS rows_after,
       rows_before - rows_after AS removed, removed / greatest(rows_before, 1) AS removed_ratio
FROM (SELECT *, count(*) AS copies FROM user_records GROUP BY ALL)
