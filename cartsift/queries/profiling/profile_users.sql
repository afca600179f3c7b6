WITH numbers AS (
    SELECT unnest(['id', 'age', 'income', 'shard']) AS column_name, unnest([id, age, income, shard]::DOUBLE[]) AS value
    FROM (SELECT 1) LEFT JOIN user_records ON true
), texts AS (
    SELECT unnest(['user_name', 'gender', 'registration_date', 'last_login',
                   'purchase_history', 'login_history', 'phone_number'])
               AS column_name,
           unnest([user_name, gender, registration_date, last_login,
                   purchase_history, login_history, phone_number]) AS value
    FROM (SELECT 1) LEFT JOIN user_records ON true
)
SELECT column_name, count(value) AS value_count, avg(value) AS mean,
       CASE WHEN count(value) > 1 AND bool_or(isnan(value)) THEN 'NaN'::DOUBLE
            ELSE stddev_samp(value) FILTER (NOT isnan(value)) END AS stddev,
       min(value) AS min_number, max(value) AS max_number, NULL::VARCHAR AS min_text, NULL::VARCHAR AS max_text
FROM numbers GROUP BY column_name
UNION ALL
SELECT column_name, count(value), NULL, NULL, NULL, NULL, min(value), max(value) FROM texts GROUP BY column_name
