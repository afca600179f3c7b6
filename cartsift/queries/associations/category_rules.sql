-- uses: archive as mined, cells
SELECT antecedent, category AS consequent, support, confidence,
       row_number() OVER (ORDER BY antecedent, category)::INTEGER AS position
FROM cells WHERE family = 'category' AND is_rule
