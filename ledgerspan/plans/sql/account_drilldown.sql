, first_events AS (
    SELECT account_id_hashed, account_status, row_number() OVER (
        PARTITION BY account_id_hashed
        ORDER BY event_ts ASC NULLS FIRST,
                 CASE account_status WHEN 'created' THEN 0 WHEN 'closed' THEN 1 ELSE 2 END
    ) AS rn
    FROM status_history
),
creation_counts AS (
    SELECT account_id_hashed, count(*) FILTER (WHERE account_status = 'created') AS n
    FROM status_history GROUP BY account_id_hashed
),
flagged AS (
    SELECT account_id_hashed FROM creation_counts WHERE n <> 1
    UNION ALL
    SELECT account_id_hashed FROM first_events WHERE rn = 1 AND account_status <> 'created'
),
chosen AS (SELECT min(account_id_hashed) AS account_id_hashed FROM flagged WHERE account_id_hashed IS NOT NULL)
SELECT h.account_id_hashed, h.event_ts, h.account_status, h.user_id_hashed, h.account_type
FROM status_history h JOIN chosen c ON h.account_id_hashed = c.account_id_hashed
ORDER BY h.event_ts ASC NULLS FIRST,
         CASE h.account_status WHEN 'created' THEN 0 WHEN 'closed' THEN 1 ELSE 2 END
