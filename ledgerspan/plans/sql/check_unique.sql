SELECT account_sk, CAST(count(*) AS BIGINT) AS n_records FROM dim_account
WHERE account_sk IS NOT NULL GROUP BY account_sk HAVING count(*) > 1
