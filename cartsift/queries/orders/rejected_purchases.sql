-- uses: first_export as users, purchases
SELECT id, shard, purchase_history, reason FROM purchases WHERE reason IS NOT NULL
