WITH readings AS (
    SELECT DISTINCT reading_id, vin, ts, pack_temp, celsius, soc FROM typed_readings
    WHERE vin IS NOT NULL AND ts > 956678797000 AND ts < 10000000000000
),
threshold_hits AS (
    SELECT vin, ts, reading_id, 'alm_common_temp_high' AS event_name FROM readings
    WHERE isfinite(celsius) AND celsius >= 55 AND NOT regexp_matches(pack_temp, '[dDfF]')
    UNION ALL
    SELECT vin, ts, reading_id, 'alm_common_soc_low' FROM readings WHERE soc BETWEEN 0 AND 15
)
SELECT vin, event_name, min(ts) AS start_ts, max(ts) AS end_ts, count(*) AS n_hits
FROM (
    SELECT *, count_if(step IS NULL OR step > 15000)
               OVER (PARTITION BY vin, event_name ORDER BY ts, reading_id) AS episode_no
    FROM (
        SELECT *, ts - lag(ts) OVER (PARTITION BY vin, event_name ORDER BY ts, reading_id) AS step FROM threshold_hits
    )
)
GROUP BY vin, event_name, episode_no
