SELECT regexp_extract(phone_number, '[A-Za-z]+') AS first_match, count(*) AS row_count
FROM user_records WHERE regexp_matches(phone_number, '[A-Za-z]') GROUP BY first_match
