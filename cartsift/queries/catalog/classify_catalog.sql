-- uses: products
SELECT products.*, coalesce(label, 'Other') AS label
FROM products LEFT JOIN code_labels ON kind = 'category' AND code = major_category
