-- uses: gaps
SELECT count(*) AS rows_before, count(*) FILTER (len(missing) = 0) AS rows_after,
       rows_before - rows_after AS removed, removed / greatest(rows_before, 1) AS removed_ratio
FROM gaps
