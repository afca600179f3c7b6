-- The orders of `mined` with their labels and their day.
SELECT o.*,
       coalesce(p.label, 'Other') AS payment,
       r.label AS refund_status,
       CASE WHEN regexp_full_match(purchase_date, '\d{4}-\d{1,2}-\d{1,2}') AND NOT starts_with(purchase_date, '0000')
            THEN try_cast(purchase_date AS DATE) END AS purchase_day
FROM mined o
LEFT JOIN code_labels p ON p.kind = 'payment' AND p.code = o.payment_method
LEFT JOIN code_labels r ON r.kind = 'refund' AND r.code = o.payment_status
