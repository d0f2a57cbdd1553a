WITH RECURSIVE shown AS (
    SELECT vin, run_start_ts, [event_name] AS names, min(start_ts) AS shown_ts FROM ended_episodes GROUP BY ALL
    UNION ALL
    SELECT vin, run_start_ts, list_append(names, event_name), min(start_ts)
    FROM shown JOIN ended_episodes USING (vin, run_start_ts)
    WHERE start_ts > shown_ts AND len(names) < 5 AND NOT list_contains(names, event_name)
    GROUP BY ALL
)
SELECT array_to_string(names, '>') AS alarms, len(names)::INT AS n_steps, count(*) AS n_runs,
       count(*) / (SELECT count(*) FROM runs) AS support
FROM shown
WHERE len(names) >= 2
GROUP BY names
HAVING count(*) >= 2 AND count(*) * 100 >= (SELECT count(*) FROM runs)
