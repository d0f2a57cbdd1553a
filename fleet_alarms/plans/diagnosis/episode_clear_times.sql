SELECT e.vin, e.event_name, start_ts, end_ts, min(ts) AS clear_ts,
       CASE WHEN clear_ts <= end_ts + 15000 THEN 'cleared' WHEN clear_ts IS NOT NULL THEN 'cleared_late'
            WHEN next_start_ts IS NOT NULL THEN 'refired' ELSE 'unknown' END AS outcome
FROM episodes e
LEFT JOIN (SELECT * FROM flag_values WHERE flag = 0) f
       ON f.vin = e.vin AND f.event_name = e.event_name AND ts > end_ts AND ts < coalesce(next_start_ts, 10000000000000)
GROUP BY e.vin, e.event_name, start_ts, end_ts, next_start_ts
