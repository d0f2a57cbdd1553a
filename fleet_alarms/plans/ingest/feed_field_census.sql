SELECT field_name, count(*) AS n_lines, min(received_ts) AS first_received_ts, max(received_ts) AS last_received_ts,
       field_name IN ('vin', 'ts', 'veh_odo') OR field_name IN (SELECT event_name FROM alarm_names) AS is_known
FROM (SELECT received_ts, unnest(list_distinct(json_keys(object))) AS field_name FROM line_objects)
GROUP BY field_name
