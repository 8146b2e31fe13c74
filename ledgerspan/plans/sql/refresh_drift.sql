, batch_open AS (
    SELECT DISTINCT CAST(unnest(range(CAST(greatest(valid_from_date, DATE '2025-12-01') AS TIMESTAMP),
                                      CAST(coalesce(valid_to_date, DATE '2025-12-31') AS TIMESTAMP) + INTERVAL 1 DAY,
                                      INTERVAL 1 DAY)) AS DATE) AS date_day,
           user_id_hashed
    FROM f_dim_account
    WHERE valid_from_date IS NOT NULL
      AND greatest(valid_from_date, DATE '2025-12-01') <= coalesce(valid_to_date, DATE '2025-12-31')
),
refreshed_open AS (
    SELECT date_day, user_id_hashed FROM s_open_users_daily
    UNION
    SELECT date_day, user_id_hashed FROM batch_open
),
bound AS (SELECT max(date) - 14 AS b FROM f_user_activity_daily),
batch AS (
    SELECT s.date_day,
           CAST((SELECT count(DISTINCT a.user_id_hashed) FROM f_user_activity_daily a
                 WHERE a.date = s.date_day) AS BIGINT) AS daily_active_users,
           CAST((SELECT count(DISTINCT a.user_id_hashed) FROM f_user_activity_daily a
                 WHERE a.date BETWEEN s.date_day - 6 AND s.date_day) AS BIGINT) AS seven_day_active_users,
           CAST((SELECT count(DISTINCT o.user_id_hashed) FROM refreshed_open o
                 WHERE o.date_day = s.date_day) AS BIGINT) AS users_with_open_account
    FROM f_spine s, bound
    WHERE s.date_day >= bound.b
)
, refreshed AS (
    SELECT date_day, daily_active_users, seven_day_active_users, users_with_open_account,
           seven_day_active_rate
    FROM s_user_metrics_daily, bound WHERE date_day < bound.b
    UNION ALL
    SELECT date_day, daily_active_users, seven_day_active_users, users_with_open_account,
           CASE WHEN users_with_open_account > 0
                THEN CAST(seven_day_active_users AS DOUBLE) / users_with_open_account END
    FROM batch
)
SELECT coalesce(r.date_day, f.date_day) AS date_day,
       r.daily_active_users AS stored_daily_active_users,
       r.seven_day_active_users AS stored_seven_day_active_users,
       r.users_with_open_account AS stored_users_with_open_account,
       r.seven_day_active_rate AS stored_seven_day_active_rate,
       f.daily_active_users AS rebuilt_daily_active_users,
       f.seven_day_active_users AS rebuilt_seven_day_active_users,
       f.users_with_open_account AS rebuilt_users_with_open_account,
       f.seven_day_active_rate AS rebuilt_seven_day_active_rate
FROM refreshed r FULL OUTER JOIN f_user_metrics_daily f ON r.date_day = f.date_day
WHERE r.date_day IS NULL OR f.date_day IS NULL
   OR r.daily_active_users <> f.daily_active_users
   OR r.seven_day_active_users <> f.seven_day_active_users
   OR r.users_with_open_account <> f.users_with_open_account
   OR (r.seven_day_active_rate IS NULL) <> (f.seven_day_active_rate IS NULL)
   OR abs(r.seven_day_active_rate - f.seven_day_active_rate)
        > 1e-9 * greatest(abs(r.seven_day_active_rate), abs(f.seven_day_active_rate))
