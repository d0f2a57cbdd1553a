SELECT vin, subsystem, row_number() OVER (PARTITION BY vin, subsystem ORDER BY min(start_ts)) AS case_no,
       min(start_ts) AS opened_ts, max(end_ts) AS last_hit_ts, count(*) AS n_episodes, max(severity) AS max_severity,
       visit_id, visit_ts - min(start_ts) AS wait_ms
FROM (
    SELECT e.vin, c.subsystem, start_ts, end_ts, severity, visit_id, visit_ts
    FROM episodes e
    JOIN alarm_catalog c USING (event_name)
    LEFT JOIN repair_visits v ON v.vin = e.vin AND v.subsystem = c.subsystem AND visit_ts > start_ts
    QUALIFY row_number() OVER (PARTITION BY e.vin, event_name, start_ts ORDER BY visit_ts, visit_id) = 1
)
GROUP BY vin, subsystem, visit_id, visit_ts
