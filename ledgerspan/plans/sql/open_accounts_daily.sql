, accounts_open AS (SELECT date_day, count(DISTINCT account_id_hashed) AS n FROM open_days GROUP BY date_day)
SELECT s.date_day, CAST(coalesce(o.n, 0) AS BIGINT) AS open_accounts
FROM spine s LEFT JOIN accounts_open o ON o.date_day = s.date_day
