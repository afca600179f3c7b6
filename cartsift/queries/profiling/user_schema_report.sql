WITH present AS (
    SELECT column_name, row_number() OVER ()::INTEGER AS position, "null" = 'YES' AS nullable,
           CASE column_type WHEN 'VARCHAR' THEN 'string' WHEN 'INTEGER' THEN 'int'
                            ELSE lower(column_type) END AS data_type
    FROM (DESCRIBE user_records)
), required AS (
    SELECT unnest(['id', 'age', 'income', 'gender', 'registration_date', 'last_login', 'purchase_history'])
               AS column_name
)
SELECT column_name, position, data_type, nullable,
       required.column_name IS NOT NULL AS is_required, position IS NOT NULL AS is_present
FROM present FULL JOIN required USING (column_name)
