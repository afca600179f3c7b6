-- The orders in the readable JSON lines.
WITH documents AS (SELECT *, CASE WHEN json_valid(line_text) THEN line_text::JSON END AS line FROM order_jsonl)
SELECT line_no AS order_no, shard,
       [{'major_category': e ->> '$.major_category',
         'price': CASE WHEN json_type(e, '$.price') IN ('BIGINT', 'UBIGINT', 'DOUBLE')
                       THEN (e ->> '$.price')::DOUBLE END}
        FOR e IN json_extract(line, '$.items[*]')] AS items,
       line ->> '$.payment_method' AS payment_method,
       line ->> '$.payment_status' AS payment_status,
       line ->> '$.purchase_date' AS purchase_date
FROM documents
WHERE json_type(line, '$.items') = 'ARRAY'
