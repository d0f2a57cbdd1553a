WITH loads AS (
    SELECT s.start_ts, count(*) AS n_active
    FROM (SELECT DISTINCT start_ts FROM episodes) s
    JOIN episodes e ON s.start_ts BETWEEN e.start_ts AND e.end_ts + 15000
    GROUP BY s.start_ts
)
SELECT start_ts // 3600000 * 3600000 AS hour_ts, count(*) AS n_started, max(n_active) AS peak_active,
       first(start_ts ORDER BY n_active DESC, start_ts) AS peak_ts
FROM episodes JOIN loads USING (start_ts)
GROUP BY hour_ts
