WITH typical AS (
    SELECT quantile_disc(age, 0.5) FILTER (age BETWEEN 0 AND 120) AS age,
           quantile_disc(income, 0.5) FILTER (income >= 0 AND NOT isnan(income)) AS income,
           (SELECT gender FROM user_records WHERE gender IS NOT NULL
            GROUP BY gender ORDER BY count(*) DESC, gender LIMIT 1)
               AS gender
    FROM user_records
), fills AS (
    SELECT u.*,
           CASE WHEN u.age IS NULL THEN t.age END AS new_age,
           CASE WHEN u.income IS NULL OR isnan(u.income) THEN t.income END AS new_income,
           CASE WHEN u.gender IS NULL THEN t.gender END AS new_gender
    FROM user_records u, typical t
)
SELECT * EXCLUDE (new_age, new_income, new_gender)
         REPLACE (coalesce(new_age, age) AS age, coalesce(new_income, income) AS income,
                  coalesce(new_gender, gender) AS gender),
       (new_age IS NOT NULL)::INTEGER + (new_income IS NOT NULL)::INTEGER + (new_gender IS NOT NULL)::INTEGER
           AS filled_count
FROM fills
