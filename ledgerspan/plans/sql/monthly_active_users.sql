SELECT m.month_start_date,
       CAST((SELECT count(DISTINCT a.user_id_hashed) FROM user_activity_daily a
             WHERE date_trunc('month', a.date) = m.month_start_date
               AND a.date <= DATE '2025-12-31') AS BIGINT) AS monthly_active_users
FROM (SELECT DISTINCT CAST(date_trunc('month', date_day) AS DATE) AS month_start_date FROM spine) m
