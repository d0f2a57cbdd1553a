SELECT seq, vin, ts, received_ts + 900000 AS warn_ts, array_to_string(r.alarms, ',') AS alarms
FROM (
    SELECT *, lead(received_ts) OVER (PARTITION BY vin ORDER BY received_ts, seq) AS next_received_ts FROM valid_rows
) r
WHERE len(r.alarms) > 0 AND coalesce(next_received_ts, (SELECT max(received_ts) FROM all_rows)) > received_ts + 900000
