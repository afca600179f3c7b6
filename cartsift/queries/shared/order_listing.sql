-- One flat row per built order.
-- uses: built_orders
SELECT array_to_string([i.id FOR i IN items], ',') AS item_ids,
       array_to_string([i.major_category FOR i IN items], ',') AS major_categories,
       len(items) AS item_count,
       list_sum([i.price FOR i IN items]) AS total_price,
       payment_method, payment_status, purchase_date
FROM built_orders
