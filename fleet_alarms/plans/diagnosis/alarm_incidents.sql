SELECT vin, min(ts) AS start_ts, max(ts) AS end_ts, count(DISTINCT seq) AS n_records,
       count(DISTINCT event_name)::INT AS n_alarms,
       first(event_name ORDER BY ts, place) AS first_alarm, max(severity) AS max_severity
FROM (SELECT vin, incident_no, ts, seq, unnest(alarms) AS event_name FROM incident_rows)
JOIN alarm_names USING (event_name)
LEFT JOIN alarm_catalog USING (event_name)
GROUP BY vin, incident_no
