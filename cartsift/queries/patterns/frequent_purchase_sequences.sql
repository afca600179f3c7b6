-- uses: first_export as users, built_orders as mined, sold_items
WITH RECURSIVE bought AS (
    SELECT DISTINCT id, category, purchase_day FROM sold_items JOIN mined USING (order_no)
    WHERE id IS NOT NULL AND purchase_day IS NOT NULL
), followed AS (
    SELECT id, category AS pattern, 1 AS pattern_length, min(purchase_day) AS reached FROM bought GROUP BY id, category
    UNION ALL
    SELECT id, pattern || '>' || category, pattern_length + 1, min(purchase_day)
    FROM followed JOIN bought USING (id) WHERE purchase_day > reached AND pattern_length < 4 GROUP BY 1, 2, 3
)
SELECT pattern, pattern_length, count(*) AS account_count, account_count / any_value(accounts) AS support
FROM followed, (SELECT count(DISTINCT id) AS accounts FROM bought)
WHERE pattern_length >= 2 GROUP BY pattern, pattern_length HAVING support >= 0.02
