WITH seeded_hits AS (
    SELECT vin, event_name, end_ts AS ts, NULL AS seq, start_ts, start_mileage FROM saved_episodes
    UNION ALL
    SELECT vin, event_name, ts, seq, ts, veh_odo FROM hits LEFT JOIN saved_episodes USING (vin, event_name)
    WHERE end_ts IS NULL OR ts >= end_ts
)
SELECT vin, event_name, first(start_ts ORDER BY ts, seq NULLS FIRST) AS start_ts, max(ts) AS end_ts,
       first(start_mileage ORDER BY ts, seq NULLS FIRST) AS start_mileage, bool_or(seq IS NULL) AS resumed,
       count(seq) AS n_new_hits
FROM (
    SELECT *, count_if(step IS NULL OR step > 15000) OVER (PARTITION BY vin, event_name ORDER BY ts) AS episode_no
    FROM (SELECT *, ts - lag(ts) OVER (PARTITION BY vin, event_name ORDER BY ts) AS step FROM seeded_hits)
)
GROUP BY vin, event_name, episode_no
