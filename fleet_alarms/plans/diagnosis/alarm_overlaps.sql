SELECT a.event_name AS alarm_a, b.event_name AS alarm_b, count(*) AS n_pairs, count(DISTINCT a.vin) AS n_vins,
       sum(least(a.end_ts, b.end_ts) - greatest(a.start_ts, b.start_ts))::BIGINT AS overlap_ms
FROM episodes a
JOIN episodes b ON a.vin = b.vin AND a.event_name < b.event_name AND a.start_ts <= b.end_ts AND b.start_ts <= a.end_ts
GROUP BY ALL
