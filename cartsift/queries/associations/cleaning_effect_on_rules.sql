-- uses: first_export as users, built_orders as mined, occurrences
WITH pairs AS (
    SELECT antecedent, category AS consequent, count(*) AS raw_n, count(DISTINCT user_row) FILTER (is_clean) AS clean_n
    FROM mined JOIN occurrences USING (order_no) WHERE family = 'category' GROUP BY ALL
), sizes AS (
    SELECT count(*) AS raw_orders, count(DISTINCT user_row) FILTER (is_clean) AS clean_orders FROM mined
)
SELECT antecedent, p.consequent,
       p.raw_n / raw_orders AS raw_support, p.raw_n / own.raw_n AS raw_confidence,
       p.clean_n / greatest(clean_orders, 1) AS clean_support, p.clean_n / greatest(own.clean_n, 1) AS clean_confidence,
       ['neither', 'raw', 'clean', 'both'][
           1 + (raw_support >= 0.02 AND raw_confidence >= 0.5)::INTEGER
             + 2 * (clean_support >= 0.02 AND clean_confidence >= 0.5)::INTEGER] AS rule_in
FROM pairs p JOIN pairs own USING (antecedent), sizes
WHERE own.consequent = antecedent AND p.consequent <> antecedent
