-- uses: both_exports as users, built_orders
WITH written AS (
    SELECT shard, bool_and(delivered) AS is_added, any_value(len(items)) AS size
    FROM built_orders GROUP BY shard, struct_update(user_row, delivered := false)
)
SELECT shard, count(*) FILTER (NOT is_added) AS orders_before, count(*) FILTER (is_added) AS orders_added,
       count(size) AS orders_after, coalesce(sum(size), 0)::BIGINT AS items_after
FROM (SELECT DISTINCT shard FROM users) LEFT JOIN written USING (shard) GROUP BY shard
