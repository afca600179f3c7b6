-- uses: archive as mined, grid
SELECT antecedent AS refund_status, category, n, antecedent_n AS status_items, support, confidence
FROM grid WHERE family = 'refund'
