SELECT vin, event_name, start_ts, end_ts, start_mileage, trigger_seq, trigger_ts AS next_start_ts,
       trigger_mileage AS next_start_mileage, trigger_ts - end_ts AS quiet_ms
FROM ended_episodes
WHERE list_contains(trigger_alarms, event_name)
