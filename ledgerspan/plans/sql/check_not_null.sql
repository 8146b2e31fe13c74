SELECT account_id_hashed, user_id_hashed, account_type, created_ts AT TIME ZONE 'UTC' AS created_ts,
       loaded_at AT TIME ZONE 'UTC' AS loaded_at
FROM account_created
WHERE user_id_hashed IS NULL
