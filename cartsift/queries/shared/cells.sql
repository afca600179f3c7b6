-- Count, support and confidence of every cell that occurs, and whether it is a rule.
-- uses: occurrences
WITH counted AS (SELECT family, antecedent, category, count(*) AS n FROM occurrences GROUP BY ALL),
totals AS (
    SELECT family, antecedent,
           CASE family WHEN 'category' THEN count(DISTINCT order_no) ELSE count(*) END AS antecedent_n
    FROM occurrences GROUP BY family, antecedent
)
SELECT *,
       n / order_count AS support,
       n / antecedent_n AS confidence,
       CASE family WHEN 'category' THEN support >= 0.02 AND confidence >= 0.5
                   WHEN 'payment' THEN support >= 0.01 AND confidence >= 0.6
                   ELSE support >= 0.005 AND confidence >= 0.4 END AS is_rule
FROM counted JOIN totals USING (family, antecedent), (SELECT count(*) AS order_count FROM mined)
