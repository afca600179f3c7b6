SELECT DISTINCT * FROM user_records
