WITH cells AS (
    SELECT unnest(json_keys(to_json(u))) AS column_name, to_json(u) AS user_row
    FROM (SELECT DISTINCT * FROM user_records) u
), alike AS (
    SELECT column_name, count(*) AS size FROM cells
    GROUP BY column_name, json_merge_patch(user_row, json_object(column_name, NULL)) HAVING size > 1
)
SELECT column_name, count(size) AS group_count, coalesce(sum(size - 1), 0)::BIGINT AS extra_rows
FROM (DESCRIBE user_records) LEFT JOIN alike USING (column_name) GROUP BY column_name
