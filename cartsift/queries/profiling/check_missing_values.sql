WITH counted AS (
    SELECT unnest(['id', 'age', 'income', 'gender', 'registration_date', 'last_login', 'purchase_history'])
               AS column_name,
           count(*) AS total_rows,
           count(*) - unnest([count(id), count(age), count(income), count(gender), count(registration_date),
                              count(last_login), count(purchase_history)]) AS null_count
    FROM user_records
)
SELECT *, null_count / greatest(total_rows, 1) AS null_ratio,
       printf('%.4f%%', round_even(null_count * 1000000 / greatest(total_rows, 1), 0) / 10000) AS null_percent
FROM counted
