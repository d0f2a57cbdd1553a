SELECT vin, event_name, start_ts, end_ts, duration_ms, start_mileage, status FROM ended_episodes
WHERE next_start_ts IS NULL
