SELECT * FROM user_metrics_daily
WHERE daily_active_users > users_with_open_account OR seven_day_active_users > users_with_open_account
