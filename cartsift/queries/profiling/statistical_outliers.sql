-- uses: first_export as users, measured
WITH numbers AS (
    SELECT unnest(['age', 'income', 'avg_price', 'login_count']) AS measure_name,
           nullif(unnest([age, income, purchase_avg_price, login_count]::DOUBLE[]), 'NaN'::DOUBLE) AS value
    FROM (SELECT 1) LEFT JOIN measured ON true
), fences AS (
    SELECT measure_name, count(value) AS value_count,
           quantile_disc(value, 0.25) AS q1, quantile_disc(value, 0.75) AS q3,
           q1 - 1.5 * (q3 - q1) AS low_fence, q3 + 1.5 * (q3 - q1) AS high_fence
    FROM numbers GROUP BY measure_name
)
SELECT fences.*, count(*) FILTER (value < low_fence) AS below_count, count(*) FILTER (value > high_fence) AS above_count
FROM fences JOIN numbers USING (measure_name) GROUP BY ALL
