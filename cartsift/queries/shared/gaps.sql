-- The required values that each row of the export lacks.
SELECT *,
       [name FOR name IN [
           CASE WHEN id IS NULL THEN 'id' END,
           CASE WHEN age IS NULL THEN 'age' END,
           CASE WHEN income IS NULL OR isnan(income) THEN 'income' END,
           CASE WHEN gender IS NULL THEN 'gender' END,
           CASE WHEN registration_date IS NULL THEN 'registration_date' END,
           CASE WHEN last_login IS NULL THEN 'last_login' END,
           CASE WHEN purchase_history IS NULL THEN 'purchase_history' END
       ] IF name IS NOT NULL] AS missing
FROM user_records
