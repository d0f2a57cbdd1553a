SELECT vin, ts, seq, received_ts, veh_odo, len(alarms)::INT AS n_alarms
FROM punctual_rows
QUALIFY row_number() OVER (PARTITION BY vin, ts ORDER BY received_ts, seq) = 1
