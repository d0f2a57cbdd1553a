WITH numbered AS (
    SELECT *, count_if(step IS NULL OR step > gap_ms)
               OVER (PARTITION BY gap_ms, vin, event_name ORDER BY ts, seq) AS chain_no
    FROM (SELECT *, unnest([5000, 15000, 30000, 60000, 300000])::BIGINT AS gap_ms FROM numbered_hits)
)
SELECT gap_ms, event_name, count(*) AS n_episodes, count(*) FILTER (duration_ms = 0) AS n_instant,
       sum(duration_ms)::BIGINT AS total_duration_ms, max(duration_ms) AS max_duration_ms
FROM (
    SELECT gap_ms, event_name, max(ts) - min(ts) AS duration_ms FROM numbered GROUP BY gap_ms, vin, event_name, chain_no
)
GROUP BY gap_ms, event_name
