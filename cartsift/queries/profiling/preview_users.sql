SELECT row_number() OVER (ORDER BY u)::INTEGER AS position, u.*
FROM (SELECT * FROM user_records ORDER BY ALL NULLS LAST LIMIT 5) u
