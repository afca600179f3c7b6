-- uses: first_export as users, order_listing
SELECT * FROM order_listing
