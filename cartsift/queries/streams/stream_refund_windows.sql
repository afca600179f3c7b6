-- uses: archive as mined, labelled_orders
SELECT window_start, payment, count(*) AS order_count, count(refund_status) AS refunded_orders,
       refunded_orders / order_count AS refund_rate
FROM (SELECT *, purchase_day - unnest(range(7))::INTEGER AS window_start
      FROM labelled_orders WHERE purchase_day IS NOT NULL)
GROUP BY window_start, payment
