SELECT t.date, t.account_id_hashed, t.transactions_num,
       CASE
         WHEN t.transactions_num IS NULL OR t.transactions_num <= 0 THEN 'non_positive_count'
         WHEN t.account_id_hashed IS NULL
           OR NOT EXISTS (SELECT 1 FROM dim_account d WHERE d.account_id_hashed = t.account_id_hashed)
           THEN 'unknown_account'
         ELSE 'outside_period'
       END AS reason
FROM stage_transactions t
WHERE t.transactions_num IS NULL OR t.transactions_num <= 0 OR t.date IS NULL OR t.account_id_hashed IS NULL
   OR NOT EXISTS (
        SELECT 1 FROM dim_account d
        WHERE d.account_id_hashed = t.account_id_hashed
          AND d.valid_from_date <= t.date AND (d.valid_to_date IS NULL OR t.date <= d.valid_to_date))
