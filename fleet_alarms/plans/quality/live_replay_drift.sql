SELECT vin, phase,
       CASE WHEN r.status IS NULL THEN 'live_only' WHEN l.status IS NULL THEN 'replay_only'
            WHEN l.status <> r.status THEN 'status_differs' WHEN l.end_ts <> r.end_ts THEN 'end_differs'
            ELSE 'same' END AS kind,
       count(*) AS n_updates
FROM (
    SELECT *, if(status = 1, 'open', 'end') AS phase,
           row_number() OVER (PARTITION BY vin, event_name, start_ts, status = 1 ORDER BY open_seq) AS repeat_no
    FROM live_change_log
) l
FULL JOIN (SELECT *, if(status = 1, 'open', 'end') AS phase, 1 AS repeat_no FROM change_log) r
USING (vin, event_name, start_ts, phase, repeat_no)
GROUP BY ALL
