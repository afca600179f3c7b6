-- The user rows that give an order, with their items from the current catalog.
-- uses: purchases, products
WITH listed AS (SELECT order_no, generate_subscripts(ids, 1) AS position, unnest(ids) AS id FROM purchases)
SELECT *
FROM purchases
JOIN (SELECT order_no, list(p ORDER BY position) AS items FROM listed JOIN products p USING (id) GROUP BY order_no)
USING (order_no)
