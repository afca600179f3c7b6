WITH held AS (
    SELECT *, count(*) OVER (PARTITION BY id) AS orders
    FROM (SELECT DISTINCT order_no, unnest(items).id AS id FROM stored_orders) WHERE id IS NOT NULL
)
SELECT a.id AS product_id, b.id AS companion_id,
       row_number() OVER (PARTITION BY a.id ORDER BY count(*) DESC, b.id)::INTEGER AS companion_rank,
       count(*) AS n, n / a.orders AS confidence, confidence / (b.orders / (SELECT count(*) FROM stored_orders)) AS lift
FROM held a JOIN held b ON a.order_no = b.order_no AND a.id <> b.id
GROUP BY a.id, b.id, a.orders, b.orders HAVING n >= 2 QUALIFY companion_rank <= 5
