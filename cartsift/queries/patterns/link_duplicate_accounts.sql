WITH RECURSIVE phones AS (
    SELECT DISTINCT id, regexp_replace(phone_number, '[^0-9]', '', 'g') AS digits
    FROM user_records WHERE id IS NOT NULL AND length(digits) >= 7 AND trim(digits, '0') <> ''
), reachable AS (
    SELECT id, id AS other FROM user_records WHERE id IS NOT NULL
    UNION
    SELECT r.id, b.id FROM reachable r JOIN phones a ON a.id = r.other JOIN phones b USING (digits)
)
SELECT id, min(other) AS group_id, count(DISTINCT other) AS group_size FROM reachable GROUP BY id
