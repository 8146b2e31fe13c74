-- The account model in plain SQL over the raw logs, for checking the Spark
-- jobs.  Written from the definitions with direct joins: pairwise next-close
-- lookups, per-day expansion and range joins, not the interval sweeps the
-- jobs use.  Reporting day: 2025-12-31.  Staging turns the logs' instants into
-- UTC wall-clock timestamps, so every later day is a UTC day.
WITH
stage_created AS (
    SELECT account_id_hashed, user_id_hashed, account_type, created_ts AT TIME ZONE 'UTC' AS created_ts
    FROM (
        SELECT *, row_number() OVER (
            PARTITION BY account_id_hashed, created_ts
            ORDER BY user_id_hashed ASC NULLS LAST, account_type ASC NULLS LAST
        ) AS rn
        FROM account_created
    ) WHERE rn = 1
),
stage_closed AS (SELECT DISTINCT account_id_hashed, closed_ts AT TIME ZONE 'UTC' AS closed_ts FROM account_closed),
stage_reopened AS (
    SELECT DISTINCT account_id_hashed, reopened_ts AT TIME ZONE 'UTC' AS reopened_ts FROM account_reopened
),
stage_transactions AS (
    SELECT date, account_id_hashed, CAST(max(transactions_num) AS BIGINT) AS transactions_num
    FROM account_transactions GROUP BY date, account_id_hashed
),
status_history AS (
    SELECT account_id_hashed, created_ts AS event_ts, 'created' AS account_status,
           coalesce(user_id_hashed, 'not_informed') AS user_id_hashed,
           coalesce(account_type, 'not_informed') AS account_type
    FROM stage_created
    UNION ALL
    SELECT account_id_hashed, closed_ts, 'closed', 'not_applied', 'not_applied' FROM stage_closed
    UNION ALL
    SELECT account_id_hashed, reopened_ts, 'reopened', 'not_applied', 'not_applied' FROM stage_reopened
),
expected_periods AS (
    SELECT account_id_hashed, event_ts AS valid_from_at FROM status_history
    WHERE account_status IN ('created', 'reopened')
),
period_starts AS (
    SELECT DISTINCT account_id_hashed, event_ts AS valid_from_at FROM status_history
    WHERE account_status IN ('created', 'reopened') AND account_id_hashed IS NOT NULL
),
periods AS (
    SELECT s.account_id_hashed, s.valid_from_at, min(c.event_ts) AS valid_to_at
    FROM period_starts s
    LEFT JOIN status_history c
      ON c.account_id_hashed = s.account_id_hashed AND c.account_status = 'closed'
     AND c.event_ts > s.valid_from_at
    GROUP BY s.account_id_hashed, s.valid_from_at
),
creations AS (
    SELECT account_id_hashed, user_id_hashed, account_type FROM status_history
    WHERE account_status = 'created' AND account_id_hashed IS NOT NULL
),
dim_account AS (
    SELECT
        md5(p.account_id_hashed
            || strftime(p.valid_from_at, '%Y-%m-%d %H:%M:%S')
            || CASE
                 WHEN epoch_us(p.valid_from_at) % 1000000 = 0 THEN ''
                 WHEN epoch_us(p.valid_from_at) % 1000 = 0
                   THEN '.' || lpad(CAST((epoch_us(p.valid_from_at) % 1000000) // 1000 AS VARCHAR), 3, '0')
                 ELSE '.' || lpad(CAST(epoch_us(p.valid_from_at) % 1000000 AS VARCHAR), 6, '0')
               END
            || '+00') AS account_sk,
        p.account_id_hashed, c.user_id_hashed, c.account_type,
        p.valid_to_at IS NULL AS is_current,
        CAST(p.valid_from_at AS DATE) AS valid_from_date,
        CAST(p.valid_to_at AS DATE) AS valid_to_date,
        p.valid_from_at, p.valid_to_at
    FROM periods p JOIN creations c ON c.account_id_hashed = p.account_id_hashed
),
dim_date AS (
    SELECT CAST(d AS DATE) AS date_day
    FROM range(TIMESTAMP '2017-01-01', TIMESTAMP '2030-12-31', INTERVAL 1 DAY) AS t(d)
),
user_activity_daily AS (
    SELECT DISTINCT t.date, d.user_id_hashed
    FROM stage_transactions t
    JOIN dim_account d
      ON d.account_id_hashed = t.account_id_hashed
     AND d.valid_from_date <= t.date AND (d.valid_to_date IS NULL OR t.date <= d.valid_to_date)
    WHERE t.transactions_num > 0
),
open_days AS (
    SELECT CAST(unnest(range(CAST(valid_from_date AS TIMESTAMP),
                             CAST(coalesce(valid_to_date, DATE '2025-12-31') AS TIMESTAMP) + INTERVAL 1 DAY,
                             INTERVAL 1 DAY)) AS DATE) AS date_day,
           user_id_hashed, account_id_hashed, account_type
    FROM dim_account
    WHERE valid_from_date IS NOT NULL AND valid_from_date <= coalesce(valid_to_date, DATE '2025-12-31')
),
open_users_daily AS (SELECT DISTINCT date_day, user_id_hashed FROM open_days),
bounds AS (
    SELECT CASE WHEN min(date) IS NOT NULL THEN greatest(min(date) - 6, DATE '2017-01-01') END AS lo,
           CASE WHEN min(date) IS NOT NULL THEN least(DATE '2025-12-31', DATE '2030-12-30') END AS hi
    FROM user_activity_daily
),
spine AS (SELECT c.date_day FROM dim_date c, bounds b WHERE c.date_day BETWEEN b.lo AND b.hi),
daily_counts AS (
    SELECT date AS date_day, count(DISTINCT user_id_hashed) AS n FROM user_activity_daily GROUP BY date
),
seven_counts AS (
    SELECT s.date_day, count(DISTINCT a.user_id_hashed) AS n
    FROM spine s JOIN user_activity_daily a ON a.date BETWEEN s.date_day - 6 AND s.date_day
    GROUP BY s.date_day
),
open_counts AS (SELECT date_day, count(DISTINCT user_id_hashed) AS n FROM open_users_daily GROUP BY date_day),
user_metrics_daily AS (
    SELECT s.date_day,
           CAST(coalesce(dc.n, 0) AS BIGINT) AS daily_active_users,
           CAST(coalesce(sc.n, 0) AS BIGINT) AS seven_day_active_users,
           CAST(coalesce(oc.n, 0) AS BIGINT) AS users_with_open_account,
           CASE WHEN coalesce(oc.n, 0) > 0 THEN CAST(coalesce(sc.n, 0) AS DOUBLE) / oc.n END AS seven_day_active_rate
    FROM spine s
    LEFT JOIN daily_counts dc ON dc.date_day = s.date_day
    LEFT JOIN seven_counts sc ON sc.date_day = s.date_day
    LEFT JOIN open_counts oc ON oc.date_day = s.date_day
)
