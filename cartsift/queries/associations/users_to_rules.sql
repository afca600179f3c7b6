-- uses: first_export as users, clean_orders as mined, cells
SELECT family, antecedent, category, n, support, confidence FROM cells WHERE is_rule
