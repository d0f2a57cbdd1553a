SELECT vin, min(ts) AS start_ts, max(ts) AS end_ts, count(*) AS n_rows,
       count(*) FILTER (len(alarms) > 0) AS n_alarm_rows,
       len(list_distinct(flatten(list(alarms))))::INT AS n_alarms,
       count(*) FILTER (step > 15000 AND step <= 900000) AS n_dropouts,
       first(veh_odo ORDER BY ts, seq) FILTER (veh_odo > 0 AND veh_odo < 1e7) AS start_mileage,
       last(veh_odo ORDER BY ts, seq) FILTER (veh_odo > 0 AND veh_odo < 1e7) AS end_mileage
FROM (
    SELECT *, count_if(step IS NULL OR step > 900000) OVER (PARTITION BY vin ORDER BY ts, seq) AS session_no
    FROM (SELECT *, ts - lag(ts) OVER (PARTITION BY vin ORDER BY ts, seq) AS step FROM valid_rows)
)
GROUP BY vin, session_no
