SELECT * FROM stage_transactions
