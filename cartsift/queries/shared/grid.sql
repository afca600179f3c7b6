-- The cells of every antecedent and category, with zeros for those that do not occur.
-- uses: cells, categories
WITH antecedents AS (
    SELECT family, antecedent, max(antecedent_n) AS antecedent_n
    FROM (SELECT family, antecedent, antecedent_n FROM cells UNION ALL SELECT kind, label, 0 FROM code_labels)
    GROUP BY ALL
)
SELECT a.*, k.category, coalesce(n, 0) AS n, coalesce(support, 0) AS support, coalesce(confidence, 0) AS confidence
FROM antecedents a
JOIN categories k ON true
LEFT JOIN cells c ON (c.family, c.antecedent, c.category) = (a.family, a.antecedent, k.category)
