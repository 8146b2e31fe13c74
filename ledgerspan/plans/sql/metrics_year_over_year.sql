SELECT m.date_day, m.daily_active_users, p.daily_active_users AS prior_daily_active_users,
       m.users_with_open_account, p.users_with_open_account AS prior_users_with_open_account
FROM user_metrics_daily m LEFT JOIN user_metrics_daily p ON p.date_day = m.date_day - 364
