SELECT first_date AS date_day, CAST(count(*) AS BIGINT) AS new_users
FROM (SELECT user_id_hashed, min(valid_from_date) AS first_date FROM dim_account
      WHERE valid_from_date IS NOT NULL GROUP BY user_id_hashed)
GROUP BY first_date
