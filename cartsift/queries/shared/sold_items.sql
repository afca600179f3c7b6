-- One labelled row per item. A NaN price reads as null.
-- uses: labelled_orders
SELECT i.*, coalesce(c.label, 'Other') AS category, CASE WHEN NOT isnan(item.price) THEN item.price END AS price
FROM (
    SELECT order_no, payment, payment_status, refund_status, purchase_day,
           (generate_subscripts(items, 1) - 1)::INTEGER AS position, unnest(items) AS item
    FROM labelled_orders
) i
LEFT JOIN code_labels c ON c.kind = 'category' AND c.code = i.item.major_category
