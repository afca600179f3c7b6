-- uses: archive as mined, grid
WITH leaders AS (
    SELECT family, category,
           row_number() OVER (PARTITION BY family ORDER BY sum(n) DESC, category)::INTEGER AS category_rank
    FROM cells WHERE family <> 'category' GROUP BY family, category QUALIFY category_rank <= 3
)
SELECT family, category, antecedent, category_rank, n,
       printf('%.2f%%', round_even(n * 10000 / (SELECT count(*) FROM stored_orders), 0) / 100) AS support_percent,
       printf('%.0f%%', round_even(n * 100 / greatest(antecedent_n, 1), 0)) AS confidence_percent
FROM leaders JOIN grid USING (family, category)
