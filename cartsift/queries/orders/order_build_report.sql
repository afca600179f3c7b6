-- uses: first_export as users, built_orders
WITH outcomes AS (
    SELECT coalesce(len(p.ids), 0) AS listed, coalesce(len(o.items), 0) AS found,
           CASE WHEN p.reason IS NOT NULL THEN 'rejected' WHEN listed = 0 THEN 'empty' WHEN found = 0 THEN 'unmatched'
                WHEN found < listed THEN 'partial' ELSE 'complete' END AS outcome
    FROM purchases p LEFT JOIN built_orders o USING (order_no)
)
SELECT outcome, count(listed) AS row_count,
       coalesce(sum(listed), 0)::BIGINT AS listed_items, coalesce(sum(found), 0)::BIGINT AS matched_items
FROM (SELECT unnest(['rejected', 'empty', 'unmatched', 'partial', 'complete']) AS outcome)
LEFT JOIN outcomes USING (outcome) GROUP BY outcome
