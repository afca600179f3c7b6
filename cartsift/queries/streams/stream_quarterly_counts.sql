-- uses: archive as mined, sold_items
SELECT year(purchase_day)::INTEGER AS purchase_year, quarter(purchase_day)::INTEGER AS purchase_quarter, category,
       count(*) AS n, count(*) FILTER (price > 5000) AS high_value_items
FROM sold_items WHERE purchase_day IS NOT NULL GROUP BY ALL
