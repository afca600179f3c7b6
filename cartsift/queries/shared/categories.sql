-- The listed categories, and Other if some item has it.
-- uses: sold_items
SELECT label AS category FROM code_labels WHERE kind = 'category' UNION SELECT category FROM sold_items
