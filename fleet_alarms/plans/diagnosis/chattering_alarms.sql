SELECT vin, event_name, max(burst_size) AS peak_episodes,
       first(start_ts ORDER BY burst_size DESC, start_ts) AS peak_start_ts,
       count(*) AS n_episodes
FROM (
    SELECT vin, event_name, a.start_ts, count(*) AS burst_size
    FROM episodes a JOIN episodes b USING (vin, event_name)
    WHERE b.start_ts - a.start_ts BETWEEN 0 AND 300000
    GROUP BY ALL
)
GROUP BY vin, event_name
HAVING peak_episodes >= 3
