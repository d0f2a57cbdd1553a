SELECT vin, event_name, start_ts, end_ts, duration_ms FROM episodes
