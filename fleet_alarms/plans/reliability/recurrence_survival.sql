SELECT *, product(1 - n_returned / n_at_risk) OVER (PARTITION BY event_name ORDER BY wait_hours) AS survival
FROM (
    SELECT r.*, (
        SELECT count(*) FROM waits w WHERE w.event_name = r.event_name AND w.wait_ms // 3600000 >= wait_hours
    ) AS n_at_risk
    FROM (
        SELECT event_name, wait_ms // 3600000 AS wait_hours, count(*) AS n_returned
        FROM waits WHERE returned GROUP BY ALL
    ) r
)
