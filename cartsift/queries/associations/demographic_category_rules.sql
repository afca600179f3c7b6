-- uses: first_export as users, built_orders as mined, occurrences
WITH grouped AS (
    SELECT order_no, gender, (age // 10 * 10)::INTEGER AS age_decade,
           count(*) OVER (PARTITION BY gender, age // 10) AS group_orders
    FROM mined WHERE gender IS NOT NULL AND age BETWEEN 0 AND 120
), pairs AS (
    SELECT gender, age_decade, antecedent, category AS consequent, group_orders, count(*) AS n
    FROM grouped JOIN occurrences USING (order_no) WHERE family = 'category' GROUP BY ALL
)
SELECT p.*, p.n / p.group_orders AS support, p.n / own.n AS confidence
FROM pairs p JOIN pairs own USING (gender, age_decade, antecedent)
WHERE own.consequent = antecedent AND p.consequent <> antecedent AND support >= 0.02 AND confidence >= 0.5
