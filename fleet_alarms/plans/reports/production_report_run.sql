WITH
wide_episodes AS (
    SELECT vin, event_name, min(start_ts) AS start_ts, max(end_ts) AS end_ts
    FROM (
        SELECT *, count_if(pause IS NULL OR pause > 30000) OVER (PARTITION BY vin, event_name ORDER BY start_ts) AS n
        FROM (SELECT *, start_ts - lag(end_ts) OVER (PARTITION BY vin, event_name ORDER BY start_ts) AS pause FROM episodes)
    )
    GROUP BY vin, event_name, n
),
judged AS (
    SELECT *, lead(start_ts) OVER (PARTITION BY vin, event_name ORDER BY start_ts) - end_ts AS quiet_ms,
           coalesce(max(end_ts) OVER (
               PARTITION BY vin ORDER BY start_ts RANGE BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING
           ) < start_ts - 30000, true) AS is_root,
           place = min(place) OVER (PARTITION BY vin, start_ts) AS comes_first
    FROM wide_episodes JOIN alarm_names USING (event_name)
)
SELECT event_name, count(*) AS n_episodes, sum(end_ts - start_ts)::BIGINT AS alarm_ms,
       max(end_ts - start_ts) AS longest_ms,
       len(list_distinct(flatten(list(generate_series(start_ts // 86400000, end_ts // 86400000))))) AS n_days,
       list_sort(list(quiet_ms) FILTER (quiet_ms IS NOT NULL))[(count(quiet_ms) + 1) // 2] AS median_quiet_ms,
       count(*) FILTER (is_root AND comes_first) AS n_incidents_led, count(*) FILTER (is_root) AS n_roots
FROM judged GROUP BY event_name
