, inside AS (
    SELECT t.account_id_hashed, t.date
    FROM stage_transactions t
    JOIN dim_account d
      ON d.account_id_hashed = t.account_id_hashed
     AND d.valid_from_date <= t.date AND (d.valid_to_date IS NULL OR t.date <= d.valid_to_date)
    WHERE t.transactions_num > 0
)
SELECT DISTINCT d.account_id_hashed, d.user_id_hashed, d.account_type,
       (SELECT max(i.date) FROM inside i WHERE i.account_id_hashed = d.account_id_hashed) AS last_active_date
FROM dim_account d
WHERE d.is_current AND d.valid_from_date <= DATE '2025-12-31'
  AND NOT EXISTS (SELECT 1 FROM inside i WHERE i.account_id_hashed = d.account_id_hashed
                    AND i.date BETWEEN DATE '2025-12-31' - 29 AND DATE '2025-12-31')
