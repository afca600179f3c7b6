-- uses: archive as mined, sold_items
SELECT order_no, position, item.id AS product_id, item.price AS price, category, refund_status
FROM sold_items WHERE refund_status IS NOT NULL
