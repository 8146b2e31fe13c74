SELECT current_count, CAST(count(*) AS BIGINT) AS number_of_accounts
FROM (SELECT account_id_hashed, CAST(count(*) FILTER (WHERE is_current) AS BIGINT) AS current_count
      FROM dim_account GROUP BY account_id_hashed)
WHERE current_count <> 1 GROUP BY current_count ORDER BY current_count
