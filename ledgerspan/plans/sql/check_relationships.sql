SELECT d.valid_from_date FROM dim_account d
WHERE d.valid_from_date IS NOT NULL AND d.valid_from_date NOT IN (SELECT date_day FROM dim_date)
