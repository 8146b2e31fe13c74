SELECT date, account_id_hashed, CAST(transactions_num AS BIGINT) AS transactions_num FROM account_transactions
