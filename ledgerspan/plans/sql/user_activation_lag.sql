, opened AS (
    SELECT user_id_hashed, min(valid_from_date) AS first_open_date FROM dim_account
    WHERE valid_from_date IS NOT NULL GROUP BY user_id_hashed
),
active AS (SELECT user_id_hashed, min(date) AS first_active_date FROM user_activity_daily GROUP BY user_id_hashed)
SELECT o.user_id_hashed, o.first_open_date, a.first_active_date,
       CAST(a.first_active_date - o.first_open_date AS INTEGER) AS days_to_first_activity
FROM opened o LEFT JOIN active a ON a.user_id_hashed = o.user_id_hashed
