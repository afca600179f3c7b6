-- Each user row with the fields of its purchase document, or the reason why that is unreadable.
-- uses: judged
WITH documents AS (
    SELECT *, row_number() OVER (ORDER BY user_row) AS order_no,
           CASE WHEN json_valid(purchase_history) THEN purchase_history::JSON END AS purchase,
           json_extract(purchase, '$.items[*]') AS elements
    FROM judged
)
SELECT * EXCLUDE (purchase, elements),
       CASE WHEN purchase_history IS NULL THEN 'null_document'
            WHEN json_type(purchase) IS DISTINCT FROM 'OBJECT' THEN 'not_an_object'
            WHEN json_type(purchase, '$.items') IS DISTINCT FROM 'ARRAY' THEN 'no_items'
            WHEN len([e FOR e IN elements IF json_type(e, '$.id') IS NULL]) > 0 THEN 'item_without_id'
       END AS reason,
       CASE WHEN reason IS NULL THEN
           [CASE WHEN json_type(e, '$.id') IN ('BIGINT', 'UBIGINT') THEN try_cast(e ->> '$.id' AS BIGINT) END
            FOR e IN elements]
       END AS ids,
       purchase ->> '$.payment_method' AS payment_method,
       purchase ->> '$.payment_status' AS payment_status,
       purchase ->> '$.purchase_date' AS purchase_date
FROM documents
