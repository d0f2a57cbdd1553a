SELECT * FROM (
    SELECT seq, vin, ts, veh_odo,
           lag(if(veh_odo > 0 AND veh_odo < 1e7, ts, NULL) IGNORE NULLS) OVER in_order AS prev_ts,
           lag(if(veh_odo > 0 AND veh_odo < 1e7, veh_odo, NULL) IGNORE NULLS) OVER in_order AS prev_odo,
           CASE WHEN NOT (veh_odo > 0 AND veh_odo < 1e7) THEN 'out_of_range' WHEN veh_odo < prev_odo THEN 'rollback'
                WHEN veh_odo - prev_odo > 1 + 250 * (ts - prev_ts) / 3600000 THEN 'jump' END AS fault
    FROM valid_rows
    WINDOW in_order AS (PARTITION BY vin ORDER BY ts, seq)
)
WHERE fault IS NOT NULL
