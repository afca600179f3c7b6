-- The verdict of each validity rule on each user row: true if it fires, null if it cannot be judged.
-- uses: measured
SELECT *,
       [{'rule_name': 'age', 'fires': age < 0 OR age > 120},
        {'rule_name': 'income', 'fires': income < 0},
        {'rule_name': 'avg_price', 'fires': purchase_avg_price < 0},
        {'rule_name': 'login_count', 'fires': login_count < 0},
        {'rule_name': 'date_order', 'fires': registration_day > login_day},
        {'rule_name': 'phone', 'fires': regexp_matches(phone_number, '[A-Za-z]')}] AS verdicts,
       [v.rule_name FOR v IN verdicts IF v.fires] AS broken,
       [v.rule_name FOR v IN verdicts IF v.fires IS NULL] AS undecided,
       len(broken) + len(undecided) = 0 AS is_valid,
       id IS NOT NULL AND age IS NOT NULL AND NOT coalesce(isnan(income), true) AND gender IS NOT NULL
           AND registration_date IS NOT NULL AND last_login IS NOT NULL AND purchase_history IS NOT NULL AS is_complete,
       is_valid AND is_complete AS is_clean
FROM measured
