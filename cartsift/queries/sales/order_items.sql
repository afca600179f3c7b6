-- uses: archive as mined, sold_items
SELECT order_no, position, item.id AS product_id, item.category AS minor_category, item.price AS price,
       category, payment,
       payment_status, purchase_day, quarter(purchase_day)::INTEGER AS purchase_quarter
FROM sold_items
