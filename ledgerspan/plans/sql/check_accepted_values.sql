SELECT account_type, CAST(count(*) AS BIGINT) AS n_records FROM dim_account
WHERE account_type IS NOT NULL
  AND account_type NOT IN ('uk_retail_pot', 'uk_retail', 'uk_retail_joint', 'not_informed', 'not_applied')
GROUP BY account_type
