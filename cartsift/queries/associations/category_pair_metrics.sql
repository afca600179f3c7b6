-- uses: archive as mined, grid
SELECT antecedent, category AS consequent, n, support, confidence FROM grid WHERE family = 'category'
