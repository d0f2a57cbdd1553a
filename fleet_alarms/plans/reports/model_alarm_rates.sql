WITH distances AS (
    SELECT vin, sum(rise) AS km
    FROM (
        SELECT vin, veh_odo - lag(veh_odo) OVER in_order AS rise, ts - lag(ts) OVER in_order AS elapsed
        FROM usable_rows
        WINDOW in_order AS (PARTITION BY vin ORDER BY ts, seq)
    )
    WHERE rise BETWEEN 0 AND 1 + 250 * elapsed / 3600000
    GROUP BY vin
)
SELECT coalesce(model_name, 'unknown') AS model_name, count(*) AS n_vins, coalesce(sum(km), 0) AS distance_km,
       coalesce(sum(n), 0)::BIGINT AS n_episodes, 1000 * n_episodes / nullif(distance_km, 0) AS per_1000_km
FROM (SELECT DISTINCT vin FROM valid_rows)
LEFT JOIN distances USING (vin)
LEFT JOIN (SELECT vin, count(*) AS n FROM episodes GROUP BY vin) USING (vin)
LEFT JOIN vehicles USING (vin)
GROUP BY 1
