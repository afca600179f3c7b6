-- uses: line_orders as mined, labelled_orders
SELECT l.shard, count(*) AS line_count, count(order_no) AS order_count, line_count - order_count AS bad_lines,
       coalesce(sum(len(items)), 0)::BIGINT AS item_count,
       coalesce(sum(list_sum([i.price FOR i IN items])), 0) AS total_price,
       min(purchase_day) AS first_day, max(purchase_day) AS last_day
FROM order_jsonl l LEFT JOIN labelled_orders ON order_no = line_no GROUP BY l.shard
