-- The rows of the export and of the next delivery.
SELECT *, false AS delivered FROM user_records
UNION ALL
SELECT *, true FROM user_delivery
