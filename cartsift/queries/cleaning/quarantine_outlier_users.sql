-- uses: first_export as users, judged
SELECT user_row.*,
       coalesce(array_to_string(broken, ','), '') AS broken_rules,
       coalesce(array_to_string(undecided, ','), '') AS unknown_rules
FROM judged WHERE NOT is_valid
