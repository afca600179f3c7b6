-- uses: archive as mined, holdings
SELECT category, count(*) AS order_count,
       count(*) FILTER (refund_status = 'FullRefund') AS full_refunds,
       count(*) FILTER (refund_status = 'PartialRefund') AS partial_refunds,
       (full_refunds + partial_refunds) / order_count AS refund_rate,
       refund_rate / (SELECT nullif(count(refund_status), 0) / count(*) FROM labelled_orders) AS lift
FROM holdings GROUP BY category
