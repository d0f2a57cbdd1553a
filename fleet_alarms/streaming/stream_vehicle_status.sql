SELECT vin, max(ts) AS last_ts, coalesce(array_to_string(last(alarms ORDER BY ts, seq), ','), '') AS active_alarms,
       last(veh_odo ORDER BY ts, seq) FILTER (veh_odo > 0 AND veh_odo < 1e7) AS last_mileage,
       max(ts) FILTER (len(alarms) > 0) AS last_alarm_ts, count(*) AS n_rows
FROM valid_rows
WHERE ts < received_ts + 300000
GROUP BY vin
