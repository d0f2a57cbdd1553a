SELECT window_start_ts, event_name, count(*) AS n_hits, count(DISTINCT vin) AS n_vins
FROM (
    SELECT vin, event_name, (ts // 300000 - unnest([0, 1, 2])) * 300000 AS window_start_ts
    FROM hits WHERE abs(ts - received_ts) < 300000
)
GROUP BY window_start_ts, event_name
