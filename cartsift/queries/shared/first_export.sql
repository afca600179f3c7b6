-- The rows of the export.
SELECT * FROM user_records
