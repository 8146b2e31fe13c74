SELECT * FROM open_users_daily
