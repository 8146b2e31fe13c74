SELECT t.date, t.account_id_hashed,
       (SELECT arg_max(p.account_sk, p.valid_from_at) FROM dim_account p
        WHERE p.account_id_hashed = t.account_id_hashed AND p.valid_from_date <= t.date
          AND (p.valid_to_date IS NULL OR p.valid_to_date >= t.date)) AS account_sk,
       t.transactions_num
FROM stage_transactions t
