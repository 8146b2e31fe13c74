SELECT account_id_hashed, CAST(count(*) FILTER (WHERE is_current) AS BIGINT) AS current_count
FROM dim_account GROUP BY account_id_hashed HAVING count(*) FILTER (WHERE is_current) > 1
