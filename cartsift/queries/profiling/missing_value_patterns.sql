-- uses: gaps
SELECT coalesce(array_to_string(missing, ','), '') AS pattern, len(missing)::INTEGER AS missing_count,
       count(*) AS row_count, count(*) / (SELECT count(*) FROM user_records) AS row_share
FROM gaps GROUP BY missing
