SELECT account_type, CAST(count(*) AS BIGINT) AS row_count FROM account_created
GROUP BY account_type ORDER BY row_count DESC
