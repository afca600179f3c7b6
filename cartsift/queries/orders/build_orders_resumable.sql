-- uses: first_export as users, built_orders
SELECT p.shard, count(*) AS source_rows, count(o.items) AS order_count,
       coalesce(sum(len(o.items)), 0)::BIGINT AS item_count,
       coalesce(sum(list_sum([i.price FOR i IN o.items])), 0) AS total_price
FROM purchases p LEFT JOIN built_orders o USING (order_no) GROUP BY p.shard
