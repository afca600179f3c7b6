-- uses: archive as mined, grid
SELECT antecedent AS payment, category, n, antecedent_n AS payment_items, support, confidence
FROM grid WHERE family = 'payment'
