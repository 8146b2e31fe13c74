, lags AS (
    SELECT 'account_created' AS relation,
           CAST(CAST(loaded_at AT TIME ZONE 'UTC' AS DATE) - CAST(created_ts AT TIME ZONE 'UTC' AS DATE) AS INTEGER) AS lag_days
    FROM account_created
    UNION ALL
    SELECT 'account_closed',
           CAST(CAST(loaded_at AT TIME ZONE 'UTC' AS DATE) - CAST(closed_ts AT TIME ZONE 'UTC' AS DATE) AS INTEGER)
    FROM account_closed
    UNION ALL
    SELECT 'account_reopened',
           CAST(CAST(loaded_at AT TIME ZONE 'UTC' AS DATE) - CAST(reopened_ts AT TIME ZONE 'UTC' AS DATE) AS INTEGER)
    FROM account_reopened
    UNION ALL
    SELECT 'account_transactions', CAST(CAST(loaded_at AT TIME ZONE 'UTC' AS DATE) - date AS INTEGER)
    FROM account_transactions
)
SELECT relation, lag_days, CAST(count(*) AS BIGINT) AS row_count FROM lags GROUP BY relation, lag_days
