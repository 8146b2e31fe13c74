SELECT w.iso_week_start_date,
       CAST((SELECT count(DISTINCT a.user_id_hashed) FROM user_activity_daily a
             WHERE a.date >= w.iso_week_start_date AND a.date < w.iso_week_start_date + 7
               AND a.date <= DATE '2025-12-31') AS BIGINT) AS weekly_active_users
FROM (SELECT DISTINCT CAST(date_trunc('week', date_day) AS DATE) AS iso_week_start_date FROM spine) w
