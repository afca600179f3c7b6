-- uses: first_export as users, built_orders
SELECT product_id, count(*) AS item_count, count(DISTINCT order_no) AS purchase_count,
       count(DISTINCT order_no) FILTER (order_no NOT IN (SELECT order_no FROM built_orders)) AS lost_orders
FROM (SELECT order_no, unnest(ids) AS product_id FROM purchases)
WHERE product_id IS NOT NULL AND product_id NOT IN (SELECT id FROM products)
GROUP BY product_id
