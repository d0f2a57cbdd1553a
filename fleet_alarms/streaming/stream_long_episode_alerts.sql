WITH fresh AS (
    SELECT *, ts - max(ts) OVER (
        PARTITION BY vin, event_name ORDER BY seq ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING
    ) AS step
    FROM hits
    QUALIFY step IS NULL OR step > 0
),
placed AS (
    SELECT *, min(ts) OVER episode AS start_ts, row_number() OVER episode AS hit_no
    FROM (
        SELECT *, count_if(step IS NULL OR step > 15000) OVER (PARTITION BY vin, event_name ORDER BY seq) AS episode_no
        FROM fresh
    )
    WINDOW episode AS (PARTITION BY vin, event_name, episode_no ORDER BY seq)
)
SELECT vin, event_name, start_ts, min(ts) AS alert_ts, min(seq) AS alert_seq, min(hit_no) AS n_hits
FROM placed
WHERE ts >= start_ts + 60000
GROUP BY vin, event_name, start_ts
