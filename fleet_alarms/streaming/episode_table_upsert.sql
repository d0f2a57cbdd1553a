SELECT vin, event_name, start_ts, end_ts, n_hits, start_mileage FROM episodes
