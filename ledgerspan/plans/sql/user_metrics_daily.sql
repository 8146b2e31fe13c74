SELECT * FROM user_metrics_daily
