SELECT vin, event_name, start_ts, end_ts, status, event_type, start_mileage, trigger_seq FROM change_log
WHERE status = 1
