-- uses: first_export as users, judged
SELECT DISTINCT user_row.*, purchase_avg_price, login_count FROM judged WHERE is_clean
