SELECT seq, r.vin, ts, count(*) FILTER (status = 1) AS n_opens, count(*) FILTER (status = 0) AS n_closes
FROM alarm_rows r JOIN change_log ON trigger_seq = seq
GROUP BY seq, r.vin, ts
