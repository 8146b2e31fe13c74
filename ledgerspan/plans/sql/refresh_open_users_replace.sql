, batch AS (
    SELECT DISTINCT CAST(unnest(range(CAST(greatest(valid_from_date, DATE '2025-12-01') AS TIMESTAMP),
                                      CAST(coalesce(valid_to_date, DATE '2025-12-31') AS TIMESTAMP) + INTERVAL 1 DAY,
                                      INTERVAL 1 DAY)) AS DATE) AS date_day,
           user_id_hashed
    FROM f_dim_account
    WHERE valid_from_date IS NOT NULL
      AND greatest(valid_from_date, DATE '2025-12-01') <= coalesce(valid_to_date, DATE '2025-12-31')
)
SELECT date_day, user_id_hashed FROM s_open_users_daily WHERE date_day < DATE '2025-12-01'
UNION
SELECT date_day, user_id_hashed FROM batch
