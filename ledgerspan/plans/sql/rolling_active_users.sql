SELECT date_day, seven_day_active_users FROM user_metrics_daily
