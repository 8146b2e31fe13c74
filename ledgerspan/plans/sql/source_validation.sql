SELECT 'account_created' AS relation, 'account_id_hashed' AS column_name,
       CAST(count(*) FILTER (WHERE account_id_hashed IS NULL) AS BIGINT) AS failures FROM account_created
UNION ALL SELECT 'account_created', 'user_id_hashed', CAST(count(*) FILTER (WHERE user_id_hashed IS NULL) AS BIGINT) FROM account_created
UNION ALL SELECT 'account_created', 'created_ts', CAST(count(*) FILTER (WHERE created_ts IS NULL) AS BIGINT) FROM account_created
UNION ALL SELECT 'account_closed', 'account_id_hashed', CAST(count(*) FILTER (WHERE account_id_hashed IS NULL) AS BIGINT) FROM account_closed
UNION ALL SELECT 'account_closed', 'closed_ts', CAST(count(*) FILTER (WHERE closed_ts IS NULL) AS BIGINT) FROM account_closed
UNION ALL SELECT 'account_reopened', 'account_id_hashed', CAST(count(*) FILTER (WHERE account_id_hashed IS NULL) AS BIGINT) FROM account_reopened
UNION ALL SELECT 'account_reopened', 'reopened_ts', CAST(count(*) FILTER (WHERE reopened_ts IS NULL) AS BIGINT) FROM account_reopened
