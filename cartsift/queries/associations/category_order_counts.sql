-- uses: archive as mined, holdings
SELECT category, count(*) AS n, n / (SELECT count(*) FROM stored_orders) AS support FROM holdings GROUP BY category
