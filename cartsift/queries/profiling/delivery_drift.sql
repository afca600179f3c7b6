-- uses: both_exports as users, measured
WITH fields AS (
    SELECT delivered,
           unnest(['age', 'income', 'avg_price', 'login_count', 'id', 'gender', 'registration_date', 'last_login',
                   'purchase_history']) AS field_name,
           nullif(unnest([age, income, purchase_avg_price, login_count, id, length(gender), length(registration_date),
                          length(last_login), length(purchase_history)]::DOUBLE[]), 'NaN'::DOUBLE) AS value
    FROM (SELECT 1) LEFT JOIN measured ON true
), numbers AS (
    SELECT *,
           count(*) FILTER (NOT delivered) OVER so_far / nullif(count(*) FILTER (NOT delivered) OVER field, 0)
               - count(*) FILTER (delivered) OVER so_far / nullif(count(*) FILTER (delivered) OVER field, 0) AS gap
    FROM fields WHERE value IS NOT NULL AND field_name IN ('age', 'income', 'avg_price', 'login_count')
    WINDOW field AS (PARTITION BY field_name), so_far AS (PARTITION BY field_name ORDER BY value)
), shifts AS (
    SELECT field_name, avg(value) FILTER (NOT delivered) AS base_mean, avg(value) FILTER (delivered) AS delivery_mean,
           max(abs(gap)) AS cdf_gap
    FROM numbers GROUP BY field_name
), missing AS (
    SELECT field_name,
           coalesce(avg((value IS NULL)::INTEGER) FILTER (NOT delivered), 0) AS base_missing_ratio,
           coalesce(avg((value IS NULL)::INTEGER) FILTER (delivered), 0) AS delivery_missing_ratio
    FROM fields GROUP BY field_name
)
SELECT * FROM missing LEFT JOIN shifts USING (field_name)
