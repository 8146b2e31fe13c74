, ordered AS (
    SELECT account_id_hashed, event_ts, account_status,
           lag(account_status) OVER (
               PARTITION BY account_id_hashed
               ORDER BY event_ts, CASE account_status WHEN 'created' THEN 0 WHEN 'closed' THEN 1 ELSE 2 END
           ) AS previous_status
    FROM status_history WHERE account_id_hashed IS NOT NULL AND event_ts IS NOT NULL
)
SELECT * FROM ordered
WHERE (account_status = 'closed' AND previous_status = 'closed')
   OR (account_status = 'reopened' AND (previous_status IS NULL OR previous_status <> 'closed'))
