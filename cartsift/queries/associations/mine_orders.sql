-- uses: line_orders as mined, cells
SELECT family AS analysis, antecedent, category, n, support, confidence, is_rule FROM cells
UNION ALL
SELECT 'quarter', quarter(purchase_day)::VARCHAR, category, count(*), NULL, NULL, NULL
FROM sold_items WHERE purchase_day IS NOT NULL GROUP BY 2, 3
UNION ALL
SELECT 'high_value', payment, 'All', count(*), NULL, NULL, NULL FROM sold_items WHERE price > 5000 GROUP BY payment
