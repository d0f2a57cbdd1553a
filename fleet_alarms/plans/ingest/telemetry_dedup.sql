SELECT vin, ts, min(seq) AS seq, first(received_ts ORDER BY seq) AS received_ts, first(veh_odo ORDER BY seq) AS veh_odo,
       count(*) AS n_copies, count(DISTINCT (veh_odo, flags)) > 1 AS conflicting
FROM valid_rows
GROUP BY vin, ts
