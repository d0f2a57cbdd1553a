SELECT event_name, follower, n_episodes, count(*) AS n_followed, count(*) / n_episodes AS followed_share,
       avg(lag_ms) AS mean_lag_ms
FROM (
    SELECT a.event_name, b.event_name AS follower, min(b.start_ts - a.start_ts) AS lag_ms
    FROM episodes a
    JOIN episodes b ON a.vin = b.vin AND a.event_name <> b.event_name AND b.start_ts - a.start_ts BETWEEN 1 AND 60000
    GROUP BY a.vin, a.event_name, a.start_ts, b.event_name
)
JOIN (SELECT event_name, count(*) AS n_episodes FROM episodes GROUP BY event_name) USING (event_name)
GROUP BY event_name, follower, n_episodes
