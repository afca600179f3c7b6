-- The archived orders and those in the JSON lines, with a key that tells them apart.
-- uses: line_orders
SELECT {'is_added': false, 'number': order_no} AS order_no,
       [{'major_category': i.major_category, 'price': i.price} FOR i IN items] AS items,
       payment_method, payment_status, purchase_date
FROM stored_orders
UNION ALL
SELECT {'is_added': true, 'number': order_no}, items, payment_method, payment_status, purchase_date FROM line_orders
