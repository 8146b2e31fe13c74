SELECT * FROM user_metrics_daily
WHERE seven_day_active_rate IS NOT NULL AND (seven_day_active_rate < 0 OR seven_day_active_rate > 1)
