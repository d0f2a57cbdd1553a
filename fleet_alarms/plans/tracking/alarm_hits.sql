SELECT seq, event_name, vin, ts, veh_odo, min(ts) OVER episode AS start_ts, row_number() OVER episode AS hit_no
FROM numbered_hits
WINDOW episode AS (PARTITION BY vin, event_name, episode_no ORDER BY ts, seq)
