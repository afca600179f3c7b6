-- uses: both_exports as users, judged
SELECT * EXCLUDE delivered, bool_and(delivered) AS inserted
FROM (SELECT user_row.* FROM judged WHERE is_clean) GROUP BY ALL
