SELECT user_id_hashed,
       CAST(count(DISTINCT account_id_hashed) AS BIGINT) AS accounts,
       CAST(count(DISTINCT CASE WHEN is_current THEN account_id_hashed END) AS BIGINT) AS open_accounts,
       min(valid_from_date) AS first_valid_from_date,
       list_sort(list_distinct(list(account_type))) AS account_types
FROM dim_account GROUP BY user_id_hashed
