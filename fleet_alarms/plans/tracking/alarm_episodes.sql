SELECT vin, event_name, start_ts, end_ts, duration_ms, start_mileage, n_hits FROM episodes
