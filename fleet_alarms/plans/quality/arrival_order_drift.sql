SELECT event_name, n_event_order, n_arrival_order, n_matched, n_negative
FROM (
    SELECT event_name, count(*) AS n_event_order, count(matched) AS n_matched
    FROM episodes
    LEFT JOIN (SELECT DISTINCT vin, event_name, start_ts, end_ts, true AS matched FROM arrival_episodes)
    USING (vin, event_name, start_ts, end_ts)
    GROUP BY event_name
)
JOIN (
    SELECT event_name, count(*) AS n_arrival_order, count(*) FILTER (duration_ms < 0) AS n_negative
    FROM arrival_episodes
    GROUP BY event_name
) USING (event_name)
