-- One row for each time that a cell of a rule family is counted.
-- uses: holdings
SELECT order_no, 'category' AS family, a.category AS antecedent, b.category
FROM holdings a JOIN holdings b USING (order_no)
UNION ALL
SELECT order_no, 'payment', payment, category FROM sold_items
UNION ALL
SELECT order_no, 'refund', refund_status, category FROM sold_items WHERE refund_status IS NOT NULL
