-- The current catalog with each product's major category.
-- uses: catalog_entries
SELECT id, category, price,
       coalesce((SELECT arg_max(t.major_category, t.entry_no) FROM category_taxonomy t
                 WHERE t.category = e.category), '其他')
           AS major_category
FROM catalog_entries e
WHERE id IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY id ORDER BY release_no DESC, position DESC) = 1
