SELECT ['alarm', 'subsystem', 'fleet'][1 + grouping(e.subsystem) + grouping(e.event_name)] AS grain,
       coalesce(e.subsystem, 'ALL') AS subsystem, coalesce(e.event_name, 'ALL') AS event_name, count(*) AS n_episodes,
       count(DISTINCT vin) AS n_vins, sum(duration_ms)::BIGINT AS total_duration_ms,
       list_sort(list(duration_ms))[(50 * count(*) + 99) // 100] AS p50_ms,
       list_sort(list(duration_ms))[(95 * count(*) + 99) // 100] AS p95_ms
FROM (
    SELECT coalesce(subsystem, 'unknown') AS subsystem, event_name, vin, duration_ms
    FROM episodes LEFT JOIN alarm_catalog USING (event_name)
) e
GROUP BY ROLLUP (e.subsystem, e.event_name)
HAVING count(*) > 0
