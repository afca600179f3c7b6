-- uses: archive as mined, sold_items
SELECT order_no, position, item.id AS product_id, price, category, payment FROM sold_items WHERE price > 5000
