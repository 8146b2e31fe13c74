SELECT date, account_id_hashed, CAST(count(*) AS BIGINT) AS row_count FROM account_transactions
GROUP BY date, account_id_hashed HAVING count(*) > 1
