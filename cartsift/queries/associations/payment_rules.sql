-- uses: archive as mined, cells
SELECT antecedent AS payment, category, support, confidence,
       row_number() OVER (ORDER BY antecedent, category)::INTEGER AS position
FROM cells WHERE family = 'payment' AND is_rule
