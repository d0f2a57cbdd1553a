SELECT e.vin, event_name, start_ts, count(r.seq) AS n_rows, count(*) FILTER (len(alarms) > 0) AS n_alarm_rows,
       len(list_filter(list_distinct(flatten(list(alarms))), lambda name: name <> event_name))::INT AS n_other_alarms,
       max(veh_odo) FILTER (veh_odo > 0 AND veh_odo < 1e7)
       - min(veh_odo) FILTER (veh_odo > 0 AND veh_odo < 1e7) AS distance_km
FROM episodes e LEFT JOIN valid_rows r ON r.vin = e.vin AND r.ts >= start_ts - 300000 AND r.ts < start_ts
GROUP BY e.vin, event_name, start_ts
