SELECT id, count(*) AS row_count,
       count(DISTINCT age) AS age_values,
       count(DISTINCT income) FILTER (NOT isnan(income)) AS income_values,
       count(DISTINCT gender) AS gender_values,
       count(DISTINCT registration_date) AS registration_values,
       count(DISTINCT phone_number) AS phone_values
FROM user_records WHERE id IS NOT NULL GROUP BY id
HAVING greatest(age_values, income_values, gender_values, registration_values, phone_values) > 1
