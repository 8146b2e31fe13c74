, batch AS (
    SELECT DISTINCT CAST(unnest(range(CAST(greatest(valid_from_date, DATE '2025-12-01') AS TIMESTAMP),
                                      CAST(coalesce(valid_to_date, DATE '2025-12-31') AS TIMESTAMP) + INTERVAL 1 DAY,
                                      INTERVAL 1 DAY)) AS DATE) AS date_day,
           user_id_hashed
    FROM f_dim_account
    WHERE valid_from_date IS NOT NULL
      AND greatest(valid_from_date, DATE '2025-12-01') <= coalesce(valid_to_date, DATE '2025-12-31')
)
, stored AS (
    SELECT date_day, user_id_hashed FROM s_open_users_daily
    UNION
    SELECT date_day, user_id_hashed FROM batch
),
stale AS (
    SELECT date_day, count(*) AS n
    FROM (SELECT * FROM stored EXCEPT SELECT date_day, user_id_hashed FROM f_open_users_daily)
    GROUP BY date_day
),
missing AS (
    SELECT date_day, count(*) AS n
    FROM (SELECT date_day, user_id_hashed FROM f_open_users_daily EXCEPT SELECT * FROM stored)
    GROUP BY date_day
)
SELECT coalesce(s.date_day, m.date_day) AS date_day,
       CAST(coalesce(s.n, 0) AS BIGINT) AS stale_users,
       CAST(coalesce(m.n, 0) AS BIGINT) AS missing_users
FROM stale s FULL OUTER JOIN missing m ON s.date_day = m.date_day
