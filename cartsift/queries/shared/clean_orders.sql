-- The orders of the distinct clean user rows.
-- uses: built_orders
SELECT DISTINCT ON (user_row) * FROM built_orders WHERE is_clean
