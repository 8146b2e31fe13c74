, eligible AS (
    SELECT s.date_day, count(DISTINCT a.user_id_hashed) AS n
    FROM spine s
    JOIN user_activity_daily a ON a.date BETWEEN s.date_day - 6 AND s.date_day
    JOIN open_users_daily o ON o.date_day = s.date_day AND o.user_id_hashed = a.user_id_hashed
    GROUP BY s.date_day
)
SELECT m.date_day, m.daily_active_users,
       CAST(coalesce(e.n, 0) AS BIGINT) AS seven_day_active_users,
       m.users_with_open_account,
       CASE WHEN m.users_with_open_account > 0
            THEN CAST(coalesce(e.n, 0) AS DOUBLE) / m.users_with_open_account END AS seven_day_active_rate
FROM user_metrics_daily m LEFT JOIN eligible e ON e.date_day = m.date_day
