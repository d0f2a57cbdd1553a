SELECT vin, event_name, start_ts, end_ts, duration_ms, start_mileage, trigger_ts AS timeout_ts FROM ended_episodes
WHERE status = 2
