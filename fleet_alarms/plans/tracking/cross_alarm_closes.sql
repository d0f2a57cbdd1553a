SELECT vin, event_name, start_ts, end_ts, trigger_ts, trigger_seq,
       array_to_string(trigger_alarms, ',') AS closing_alarms
FROM ended_episodes
WHERE NOT list_contains(trigger_alarms, event_name)
