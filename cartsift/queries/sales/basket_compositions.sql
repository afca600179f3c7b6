-- uses: archive as mined, holdings
WITH baskets AS (
    SELECT coalesce(string_agg(category, ',' ORDER BY category), '') AS basket,
           count(category)::INTEGER AS category_count,
           any_value(len(items)) AS size
    FROM stored_orders LEFT JOIN holdings USING (order_no) GROUP BY order_no
)
SELECT basket, category_count, count(*) AS order_count,
       count(*) / sum(count(*)) OVER () AS order_share, avg(size) AS mean_items
FROM baskets GROUP BY basket, category_count
