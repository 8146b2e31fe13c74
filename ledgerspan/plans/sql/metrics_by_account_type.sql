, active_by_type AS (
    SELECT t.date AS date_day, d.account_type, count(DISTINCT d.user_id_hashed) AS n
    FROM stage_transactions t
    JOIN dim_account d
      ON d.account_id_hashed = t.account_id_hashed
     AND d.valid_from_date <= t.date AND (d.valid_to_date IS NULL OR t.date <= d.valid_to_date)
    WHERE t.transactions_num > 0 AND t.date IN (SELECT date_day FROM spine)
    GROUP BY 1, 2
),
open_by_type AS (
    SELECT date_day, account_type, count(DISTINCT user_id_hashed) AS n FROM open_days
    WHERE date_day IN (SELECT date_day FROM spine) GROUP BY 1, 2
)
SELECT coalesce(a.date_day, o.date_day) AS date_day, coalesce(a.account_type, o.account_type) AS account_type,
       CAST(coalesce(a.n, 0) AS BIGINT) AS daily_active_users,
       CAST(coalesce(o.n, 0) AS BIGINT) AS users_with_open_account
FROM active_by_type a FULL OUTER JOIN open_by_type o
  ON a.date_day = o.date_day AND a.account_type = o.account_type
