-- The sets of minor categories that at least one order in 200 holds, with the orders that hold them.
WITH RECURSIVE singles AS (
    SELECT item.category AS member, list(DISTINCT order_no) AS holders
    FROM (SELECT order_no, unnest(items) AS item FROM stored_orders)
    WHERE item.category IS NOT NULL GROUP BY ALL
), grown AS (
    SELECT [member] AS members, holders FROM singles WHERE len(holders) / (SELECT count(*) FROM stored_orders) >= 0.005
    UNION ALL
    SELECT list_append(g.members, s.member), list_intersect(g.holders, s.holders) AS shared
    FROM grown g JOIN singles s ON s.member > g.members[-1]
    WHERE len(shared) / (SELECT count(*) FROM stored_orders) >= 0.005
)
SELECT members, len(holders) AS n, n / (SELECT count(*) FROM stored_orders) AS support FROM grown
