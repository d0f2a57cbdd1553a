WITH readings AS (
    SELECT seq, own, lag(own IGNORE NULLS) OVER in_order AS earlier, lead(own IGNORE NULLS) OVER in_order AS later
    FROM (SELECT *, CASE WHEN veh_odo > 0 AND veh_odo < 1e7 THEN seq END AS own FROM valid_rows)
    WINDOW in_order AS (PARTITION BY vin ORDER BY ts, seq)
)
SELECT e.vin, event_name, start_ts, used.veh_odo AS start_mileage,
       CASE used.seq WHEN own THEN 'own' WHEN earlier THEN 'earlier' WHEN later THEN 'later' ELSE 'none' END AS origin,
       used.ts AS reading_ts
FROM episodes e
JOIN readings r ON r.seq = e.open_seq
LEFT JOIN valid_rows used ON used.seq = coalesce(own, earlier, later)
