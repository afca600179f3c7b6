-- uses: first_export as users, judged
SELECT coalesce(strftime(login_day, '%Y-%m'), 'unknown') AS login_month, rule_name, count(*) AS row_count,
       count(*) FILTER (fires) AS violations, count(*) FILTER (fires IS NULL) AS unknown_rows
FROM (SELECT login_day, unnest(verdicts, recursive := true) FROM judged) GROUP BY ALL
