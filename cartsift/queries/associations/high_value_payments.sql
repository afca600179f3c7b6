-- uses: archive as mined, sold_items
SELECT payment, count(*) AS n FROM sold_items WHERE price > 5000 GROUP BY payment
