-- uses: archive as mined, categories
SELECT purchase_quarter, k.category, count(order_no) AS n,
       sum(count(order_no)) OVER (PARTITION BY purchase_quarter)::BIGINT AS quarter_items
FROM (SELECT category, unnest([1, 2, 3, 4]) AS purchase_quarter FROM categories) k
LEFT JOIN sold_items i ON i.category = k.category AND quarter(purchase_day) = purchase_quarter
GROUP BY purchase_quarter, k.category
