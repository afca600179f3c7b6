SELECT * FROM user_records WHERE id IS NULL
