WITH pieces AS (
    SELECT vin, lead(ts) OVER in_order - ts AS length_ms, sum(sum(change)) OVER in_order AS n_active
    FROM (SELECT vin, unnest([start_ts, end_ts]) AS ts, unnest([1, -1]) AS change FROM episodes)
    GROUP BY vin, ts
    WINDOW in_order AS (PARTITION BY vin ORDER BY ts)
)
SELECT vin, n_rows, coalesce(n_episodes, 0) AS n_episodes, coalesce(n_alarms, 0) AS n_alarms,
       coalesce(alarm_ms, 0) AS alarm_ms,
       top_alarm, last_hit_ts
FROM (SELECT vin, count(*) AS n_rows FROM valid_rows GROUP BY vin)
LEFT JOIN (SELECT vin, sum(length_ms)::BIGINT AS alarm_ms FROM pieces WHERE n_active > 0 GROUP BY vin) USING (vin)
LEFT JOIN (
    SELECT vin, sum(n)::BIGINT AS n_episodes, count(*)::INT AS n_alarms,
           first(event_name ORDER BY n DESC, event_name) AS top_alarm,
           max(end_ts) AS last_hit_ts
    FROM (SELECT vin, event_name, count(*) AS n, max(end_ts) AS end_ts FROM episodes GROUP BY ALL)
    GROUP BY vin
) USING (vin)
