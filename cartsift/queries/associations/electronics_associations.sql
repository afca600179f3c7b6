-- uses: archive as mined, grid
SELECT category, n, support, confidence
FROM grid WHERE family = 'category' AND antecedent = 'Electronics' AND category <> 'Electronics'
