SELECT * FROM live_change_log
