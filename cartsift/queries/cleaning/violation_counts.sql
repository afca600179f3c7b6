-- uses: first_export as users, judged
SELECT rule_name, count(*) FILTER (fires) AS violations, count(v.rule_name) - count(fires) AS unknown_rows,
       violations / count(*) AS violation_ratio
FROM (SELECT unnest(['age', 'income', 'avg_price', 'login_count', 'date_order', 'phone']) AS rule_name)
LEFT JOIN (SELECT unnest(verdicts, recursive := true) FROM judged) v USING (rule_name)
GROUP BY rule_name
