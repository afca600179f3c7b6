-- uses: archive as mined, sold_items
WITH named AS (
    SELECT payment AS p, coalesce(refund_status, 'None') AS r, coalesce(quarter(purchase_day)::VARCHAR, 'Undated') AS q,
           category AS c, price
    FROM sold_items
)
SELECT coalesce(p, 'All') AS payment, coalesce(r, 'All') AS refund_status, coalesce(q, 'All') AS purchase_quarter,
       coalesce(c, 'All') AS category, count(*) AS n, count(*) FILTER (price > 5000) AS high_value_items,
       coalesce(sum(price), 0) AS total_price
FROM named GROUP BY CUBE (p, r, q, c) HAVING n > 0
