-- uses: both_exports as users, measured
WITH ranked AS (
    SELECT id, delivered, struct_update(user_row, delivered := false) AS content,
           row_number() OVER (
               PARTITION BY id
               ORDER BY login_day DESC, delivered DESC, user_name DESC, age DESC, income DESC, gender DESC,
                        registration_date DESC, last_login DESC, purchase_history DESC, login_history DESC,
                        phone_number DESC, newsletter DESC, shard DESC
           ) AS place
    FROM measured WHERE id IS NOT NULL
), winners AS (
    SELECT arg_min(content, place) AS winner, arg_min(content, place) FILTER (NOT delivered) AS earlier
    FROM ranked GROUP BY id
)
SELECT winner.* EXCLUDE delivered,
       CASE WHEN earlier IS NULL THEN 'inserted'
            WHEN earlier IS DISTINCT FROM winner THEN 'updated' ELSE 'unchanged' END
           AS outcome
FROM winners
