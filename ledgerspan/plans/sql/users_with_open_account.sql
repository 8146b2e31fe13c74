SELECT date_day, users_with_open_account FROM user_metrics_daily
