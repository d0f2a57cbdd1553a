SELECT vin, event_name, start_ts, end_ts, duration_ms FROM ended_episodes WHERE status = 0
