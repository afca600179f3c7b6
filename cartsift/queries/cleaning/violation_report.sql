-- uses: first_export as users, judged
SELECT count(*) AS rows_before,
       coalesce(sum(len(broken)), 0)::BIGINT AS rule_hits,
       rule_hits / greatest(rows_before, 1) AS hit_ratio,
       count(*) FILTER (len(broken) > 0) AS violating_rows,
       count(*) FILTER (len(broken) = 0 AND len(undecided) > 0) AS unknown_rows,
       violating_rows + unknown_rows AS removed,
       rows_before - removed AS rows_after
FROM judged
