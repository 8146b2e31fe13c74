SELECT account_sk, account_id_hashed, valid_from_at, valid_to_at FROM dim_account
WHERE valid_to_at IS NOT NULL AND valid_from_at >= valid_to_at
UNION ALL
SELECT a.account_sk, a.account_id_hashed, a.valid_from_at, a.valid_to_at
FROM dim_account a JOIN dim_account b
  ON a.account_id_hashed = b.account_id_hashed AND a.account_sk < b.account_sk
 AND (a.valid_to_at IS NULL OR a.valid_to_at > b.valid_from_at)
 AND (b.valid_to_at IS NULL OR b.valid_to_at > a.valid_from_at)
