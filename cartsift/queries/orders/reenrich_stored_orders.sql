-- uses: products
SELECT order_no, count(p.id) AS kept_items, any_value(len(items)) - kept_items AS dropped_items,
       count(p.id) FILTER (p.category IS DISTINCT FROM item.category OR p.price IS DISTINCT FROM item.price
                           OR p.major_category IS DISTINCT FROM item.major_category) AS changed_items,
       sum(p.price) AS total_price,
       CASE WHEN kept_items = 0 THEN 'deleted'
            WHEN dropped_items + changed_items > 0 THEN 'updated' ELSE 'unchanged' END
           AS outcome
FROM stored_orders
LEFT JOIN (SELECT order_no, unnest(items) AS item FROM stored_orders) USING (order_no)
LEFT JOIN products p ON p.id = item.id
GROUP BY order_no
