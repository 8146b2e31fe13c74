SELECT date_day AS date, CAST(n AS BIGINT) AS daily_active_users FROM daily_counts
