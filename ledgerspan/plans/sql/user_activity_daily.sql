SELECT * FROM user_activity_daily
