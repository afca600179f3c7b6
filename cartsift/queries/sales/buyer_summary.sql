-- uses: first_export as users, built_orders as mined, sold_items
WITH bought AS (SELECT id, i.* FROM sold_items i JOIN mined USING (order_no) WHERE id IS NOT NULL),
favourites AS (
    SELECT id, category AS top_category FROM bought GROUP BY id, category
    QUALIFY row_number() OVER (PARTITION BY id ORDER BY count(*) DESC, category) = 1
)
SELECT id, count(DISTINCT order_no) AS order_count, count(*) AS item_count, coalesce(sum(price), 0) AS total_price,
       count(DISTINCT order_no) FILTER (refund_status IS NOT NULL) AS refunded_orders,
       min(purchase_day) AS first_day, max(purchase_day) AS last_day, top_category
FROM bought JOIN favourites USING (id) GROUP BY id, top_category
