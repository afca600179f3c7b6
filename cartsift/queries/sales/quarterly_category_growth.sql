-- uses: archive as mined, sold_items
WITH quarters AS (
    SELECT year(purchase_day)::INTEGER AS purchase_year, quarter(purchase_day)::INTEGER AS purchase_quarter, category,
           count(*) AS n, coalesce(sum(price), 0) AS total_price
    FROM sold_items WHERE purchase_day IS NOT NULL GROUP BY ALL
)
SELECT q.*, coalesce(p.n, 0) AS prior_n, (q.n - p.n) / p.n AS growth
FROM quarters q
LEFT JOIN quarters p
  ON p.purchase_year = q.purchase_year - 1 AND p.purchase_quarter = q.purchase_quarter AND p.category = q.category
