-- The archived orders.
SELECT * FROM stored_orders
