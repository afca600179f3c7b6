-- The distinct categories of each order.
-- uses: sold_items
SELECT DISTINCT order_no, refund_status, category FROM sold_items
