-- uses: first_export as users, purchases as mined, labelled_orders
SELECT id, purchase_avg_price AS avg_price, len(ids) AS listed_items,
       coalesce(array_to_string(ids, ','), '') AS item_ids,
       payment_method, payment_status, purchase_date, purchase_day
FROM labelled_orders WHERE reason IS NULL
