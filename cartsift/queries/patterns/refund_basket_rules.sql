-- uses: archive as mined, holdings
WITH RECURSIVE subsets AS (
    SELECT order_no, refund_status, [category] AS members FROM holdings
    UNION ALL
    SELECT order_no, h.refund_status, list_append(members, category)
    FROM subsets JOIN holdings h USING (order_no) WHERE category > members[-1]
)
SELECT array_to_string(members, ',') AS itemset, count(*) AS order_count, count(refund_status) AS refunded_orders,
       refunded_orders / any_value(orders) AS support, refunded_orders / order_count AS confidence
FROM subsets, (SELECT count(*) AS orders FROM stored_orders)
GROUP BY members HAVING support >= 0.005 AND confidence >= 0.4
