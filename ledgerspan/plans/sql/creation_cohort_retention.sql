, firsts AS (
    SELECT account_id_hashed, min(valid_from_date) AS first_date FROM dim_account
    WHERE valid_from_date IS NOT NULL GROUP BY account_id_hashed
),
flags AS (
    SELECT f.account_id_hashed, f.first_date,
           max(CASE WHEN d.valid_from_date <= f.first_date + 30
                     AND f.first_date + 30 <= coalesce(d.valid_to_date, DATE '2025-12-31') THEN 1 ELSE 0 END) AS o30,
           max(CASE WHEN d.valid_from_date <= f.first_date + 90
                     AND f.first_date + 90 <= coalesce(d.valid_to_date, DATE '2025-12-31') THEN 1 ELSE 0 END) AS o90,
           max(CASE WHEN d.valid_from_date <= f.first_date + 365
                     AND f.first_date + 365 <= coalesce(d.valid_to_date, DATE '2025-12-31') THEN 1 ELSE 0 END) AS o365
    FROM firsts f JOIN dim_account d ON d.account_id_hashed = f.account_id_hashed
    GROUP BY f.account_id_hashed, f.first_date
)
SELECT CAST(date_trunc('month', first_date) AS DATE) AS cohort_month, CAST(count(*) AS BIGINT) AS accounts,
       CAST(sum(o30) AS BIGINT) AS open_after_30, CAST(sum(o90) AS BIGINT) AS open_after_90,
       CAST(sum(o365) AS BIGINT) AS open_after_365
FROM flags GROUP BY 1
