, ranked AS (
    SELECT account_id_hashed, account_status, row_number() OVER (
        PARTITION BY account_id_hashed
        ORDER BY event_ts ASC NULLS FIRST,
                 CASE account_status WHEN 'created' THEN 0 WHEN 'closed' THEN 1 ELSE 2 END
    ) AS rn
    FROM status_history
),
counts AS (
    SELECT account_id_hashed, count(*) FILTER (WHERE account_status = 'created') AS n
    FROM status_history GROUP BY account_id_hashed
)
SELECT account_id_hashed, CAST(n AS VARCHAR) AS violation_type FROM counts WHERE n <> 1
UNION ALL
SELECT account_id_hashed, 'first_event_not_created' FROM ranked WHERE rn = 1 AND account_status <> 'created'
