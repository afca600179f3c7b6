-- Each row of `users` as the struct `user_row`, with the values that are read from its JSON and date columns.
WITH texts AS (
    SELECT u.*, u AS user_row,
           CASE WHEN json_valid(purchase_history) THEN purchase_history ->> '$.avg_price' END AS price_text,
           CASE WHEN json_valid(login_history) THEN login_history ->> '$.login_count' END AS count_text
    FROM users u
), parsed AS (
    SELECT *,
           [CASE WHEN regexp_full_match(t, '\s*[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?\s*') THEN t::DOUBLE END
            FOR t IN [price_text, count_text]] AS numbers,
           [regexp_extract(trim(t), '^(\d{4})(?:-(\d{1,2})(?:-(\d{1,2})(?:[ T].*)?)?)?$', ['y', 'm', 'd'], 's')
            FOR t IN [registration_date, last_login]] AS parts,
           [try_cast(nullif(p.y, '0000') || '-' || coalesce(nullif(p.m, ''), '1')
                     || '-' || coalesce(nullif(p.d, ''), '1') AS DATE)
            FOR p IN parts] AS found_days
    FROM texts
)
SELECT * EXCLUDE (price_text, count_text, numbers, parts, found_days),
       numbers[1] AS purchase_avg_price,
       try_cast(trunc(numbers[2]) AS INTEGER) AS login_count,
       found_days[1] AS registration_day,
       found_days[2] AS login_day
FROM parsed
