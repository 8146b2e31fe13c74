SELECT * FROM status_history
